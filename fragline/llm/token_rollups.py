"""Token counts per source, language and tokenizer version, kept up to date by changes.

Totals are additive, so nothing is counted twice: an inserted document adds its tokens, a
deleted one takes them away, and a revised one adds the difference.  Each batch of changes
is summed and written to a folder of its own.  A batch that is committed again, after a
failure or by a retry, replaces itself.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fragline.llm import byte_bpe
from fragline.streaming.sinks import BatchTable

KEYS = ["source", "lang", "tokenizer"]


def with_token_counts(documents: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, tokens)`` of every document; a null text has none.

    ``tokenizer`` names a ``.tiktoken`` file in ``folder``, by default ``TOKENIZER_DIR``.
    """
    ranks = byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"))
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = byte_bpe.encoder(shared.value)
        for batch in texts:
            yield pa.array([len(encode(t.as_py() or "")) for t in batch], pa.int64())

    tokens = F.arrow_udf(count, "long")("text")
    return documents.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens.alias("tokens"))


class TokenRollup:
    """A table of token totals at ``path``, which every committed batch of changes updates."""

    def __init__(self, path: str):
        self.table = BatchTable(path)

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Apply ``(change, source, lang, tokenizer, tokens, old_tokens)`` rows once.

        ``change`` is ``insert``, ``delete`` or ``revise``; ``old_tokens`` counts for the
        latter only.  Null counts are zero, and a null source or language is a value like
        any other.  Rows with another ``change`` are an error.
        """
        change, tokens = F.col("change"), F.coalesce("tokens", F.lit(0))
        sign = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0).otherwise(
            F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("null")))).cast("int"))
        delta = F.when(change == "revise", tokens - F.coalesce("old_tokens", F.lit(0))).otherwise(sign * tokens)
        sums = changes.groupBy(*KEYS).agg(F.sum(sign).alias("documents"), F.sum(delta).cast("long").alias("tokens"))
        self.table.write(sums, batch_id)

    def totals(self, spark: SparkSession) -> DataFrame:
        """``(source, lang, tokenizer, documents, tokens)``, without groups that are empty again."""
        return self.table.read(spark).groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
