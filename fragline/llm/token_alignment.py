"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes of a text.

Copies are the rule in a corpus, so texts are shuffled whole, and each distinct one is
tokenised and aligned once.  An id pair's count is over documents: each text adds as many as
it has copies.  Most links belong to few pairs.  The most frequent pairs, as many as a table
of fixed size holds, are sent to every task; the rest of a text's pairs meet their counts by
a join.
"""

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from fragline.llm import byte_bpe
from fragline.llm.skew import joined
from fragline.llm.storage import stored

#: Tokens that are aligned in one go, and pairs that every task gets with their counts.
TOKENS_AT_ONCE = 1 << 20
PAIRS_AT_HAND = 1 << 20
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligner:
    """Encodes texts with a byte-level tokenizer A and a sentence-piece tokenizer B, and aligns them."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_a, self.encode_b = byte_bpe.encoder(ranks), pieces.encode
        tokens_a = {n: token for token, n in ranks.items()}
        tokens_a = [tokens_a.get(n, b"") for n in range(max(tokens_a) + 1)]
        self.tokens_b = [bytes([int(pieces.id_to_piece(n)[1:-1], 16)]) if pieces.is_byte(n)
                         else pieces.id_to_piece(n).replace("▁", " ").encode() for n in range(len(pieces))]
        self.sizes_a, self.sizes_b = (np.array([*map(len, tokens)]) for tokens in (tokens_a, self.tokens_b))
        # Every id as text, with what follows it: more of its side, or the end of its side.
        self.written = [f"{n}{end}".encode() for ids, ends in ((tokens_a, ",|"), (self.tokens_b, ",;"))
                        for end in ends for n in range(len(ids))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both; none where B's tokens do not spell the text, or there is no text."""
        if not text:
            return [], []
        b = self.encode_b(text)
        if b"".join(map(self.tokens_b.__getitem__, b)) != b" " + text.encode():
            return [], []
        return self.encode_a(" " + text), b

    def align(self, texts: list[tuple[list[int], list[int]]]) -> dict[str, pa.Array]:
        """Per text, counts and a checksum of the groups, and its distinct pairs of linked ids."""
        a, b = (np.array([n for text in texts for n in text[side]], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a, last_b = (np.cumsum([len(text[side]) for text in texts]) for side in (0, 1))
        # Wherever a token ends, a stretch ends that lies in one token of A and one of B: a link.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        cut_a, cut_b = np.isin(ends_a, cuts, assume_unique=True), np.isin(ends_b, cuts, assume_unique=True)
        groups_a, groups_b = (np.concatenate([[0], np.cumsum(cut)]) for cut in (cut_a, cut_b))
        # Tokens are written group by group, first those of A.
        first_b = np.concatenate([[0], np.flatnonzero(cut_b) + 1])
        first_a = np.concatenate([[0], np.flatnonzero(cut_a) + 1])
        order = np.empty(len(a) + len(b), np.int64)
        kinds_a, kinds_b = len(self.sizes_a), len(self.sizes_b)
        order[np.arange(len(a)) + first_b[groups_a[:-1]]] = a + kinds_a * cut_a
        order[np.arange(len(b)) + first_a[groups_b[:-1] + 1]] = 2 * kinds_a + b + kinds_b * cut_b
        order, stops = order.tolist(), np.concatenate([[0], last_a + last_b]).tolist()
        groups = [hashlib.sha256(b"".join(map(self.written.__getitem__, order[i:j]))[:-1]).hexdigest() if i < j else ""
                  for i, j in zip(stops, stops[1:])]
        text = np.searchsorted(last_a, at_a, side="right")
        links, n = np.unique((text * kinds_a + a[at_a]) * kinds_b + b[at_b], return_counts=True)
        text_of_link, pairs = np.divmod(links, kinds_a * kinds_b)
        offsets = np.searchsorted(text_of_link, np.arange(len(texts) + 1)).astype(np.int32)

        def lists(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

        def per_text(last: np.ndarray) -> pa.Array:
            return pa.array(np.diff(last, prepend=0))

        return {"n_a": per_text(last_a), "n_b": per_text(last_b),
                "n_groups": per_text(groups_a[last_a]), "n_links": pa.array(np.bincount(text, minlength=len(texts))),
                "groups_sha256": pa.array(groups), "a": lists(pairs // kinds_b), "b": lists(pairs % kinds_b), "n": lists(n)}


def aligned_texts(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per distinct text, by its hash ``key``: counts, copies, and its pairs ``a, b`` with links ``n``."""
    context = documents.sparkSession.sparkContext
    with open(b_path, "rb") as model:
        files = context.broadcast((byte_bpe.read_json_ranks(a_path), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        keys, copies, texts, tokens = [], [], [], 0

        def done() -> pa.RecordBatch:
            columns = {"key": pa.array(keys, pa.binary()), "copies": pa.array(copies, pa.int64())} | aligner.align(texts)
            return pa.record_batch(columns)

        for batch in batches:
            for key, text, n in zip(*batch.columns):
                keys.append(key.as_py())
                copies.append(n.as_py())
                texts.append(aligner.encode(text.as_py()))
                tokens += sum(map(len, texts[-1]))
                if tokens >= TOKENS_AT_ONCE:
                    yield done()
                    keys, copies, texts, tokens = [], [], [], 0
        if keys:
            yield done()

    distinct = documents.where("text <> ''").groupBy("text").agg(F.count("*").alias("n")).select(text_key(), "text", "n")
    return distinct.mapInArrow(run, "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                                    "groups_sha256 string, a array<int>, b array<int>, n array<int>")


def text_key() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("key")


def pair_counts(texts: DataFrame) -> DataFrame:
    """``(a, b, documents, best)``: how many documents link two ids, and whether no id of B has more with that of A."""
    pairs = texts.select("copies", F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.sum("copies").alias("documents"))
    pairs = stored(pairs, "pairs")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return stored(pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")),
                  "pair_counts")


def frequent(counts: DataFrame, at_hand: int) -> Column:
    """Whether a row of ``counts`` is one of the most frequent pairs, at most ``at_hand`` of which there are."""
    level = F.floor(F.log2("documents") * 16)
    room, least = at_hand, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return level >= least if least is not None else F.lit(False)


def link_measures(texts: DataFrame, counts: DataFrame, at_hand: int) -> DataFrame:
    """``texts`` with ``n_best`` and ``count_sum`` in place of their pairs."""
    is_frequent = frequent(counts, at_hand)
    known = counts.where(is_frequent).select(
        F.col("a").cast("long") * 2 ** 32 + F.col("b"), "documents", "best").toArrow()
    pairs, documents, best = (known.column(k).to_numpy() for k in range(3))
    order = np.argsort(pairs)
    # A last pair that no text has, so that every search ends inside the table.
    table = texts.sparkSession.sparkContext.broadcast((
        np.append(pairs[order], -1), np.append(documents[order], 0), np.append(best[order], False)))
    columns = ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = table.value
        for batch in batches:
            a, b, n = (batch.column(c) for c in "abn")
            offsets = a.offsets.to_numpy() - a.offsets[0].as_py()
            found, links = (a.flatten().to_numpy().astype(np.int64) << 32) + b.flatten().to_numpy(), n.flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(pairs[:-1], found)
            hit = pairs[at] == found

            def total(values: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[offsets]))

            rest = np.concatenate([[0], np.cumsum(~hit)])[offsets].astype(np.int32)
            yield pa.record_batch(
                {c: batch.column(c) for c in columns}
                | {"n_best": total(links * (best[at] & hit)), "count_sum": total(links * documents[at] * hit),
                   "rest": pa.ListArray.from_arrays(rest, found[~hit]), "n": pa.ListArray.from_arrays(rest, links[~hit])})

    kinds = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    looked_up = stored(texts.mapInArrow(run, f"{kinds}, n_best long, count_sum long, rest array<long>, n array<long>"), "links")
    rare = looked_up.select("key", F.inline(F.arrays_zip("rest", "n"))).join(
        counts.where(~is_frequent).select((F.col("a").cast("long") * 2 ** 32 + F.col("b")).alias("rest"), "documents", "best"), "rest")
    rare = rare.groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("n"))).alias("more_best"),
                                   F.sum(F.col("n") * F.col("documents")).alias("more_count"))
    return looked_up.join(rare, "key", "left").select(
        *columns, *((F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_count"))))


def alignment(documents: DataFrame, a_file: str = "byte_bpe_50k.json", b_file: str = "piece_bpe_32k.model",
              folder: str | None = None, at_hand: int = PAIRS_AT_HAND) -> DataFrame:
    """How two tokenizers align on each document, one row for every row of ``documents``.

    The columns are ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups`` between common
    ends, ``n_links`` between overlapping tokens, ``n_best`` of them whose ids are linked in the
    most documents for that id of A, ``count_sum`` of the documents that link the ids, over all
    links, and ``groups_sha256`` of the groups written as ``a,a|b;a|b,b``.  Texts that are null,
    empty, or not spelled exactly by the tokens of B have zeros and an empty checksum.  Both files
    lie in ``folder``, by default ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts = stored(aligned_texts(documents, f"{folder}/{a_file}", f"{folder}/{b_file}"), "aligned")
    measured = stored(link_measures(texts, pair_counts(texts), at_hand).withColumnRenamed("copies", "n"), "measured")
    total = measured.agg(F.sum("n")).first()[0] or 0
    keyed = documents.select("doc_id", F.when(F.col("text") != "", text_key()).alias("key"))
    rows = joined(keyed.where("key IS NOT NULL"), measured, ["key"], total)
    without = keyed.where("key IS NULL").select("doc_id", *(F.lit(0).cast("long").alias(c) for c in FIGURES), F.lit("").alias("groups_sha256"))
    return rows.select("doc_id", *FIGURES, "groups_sha256").unionByName(without)
