"""Quality rules: length, and how much of a text repeats itself, found with suffix arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fragline.llm.words import utf8_texts

SYMBOLS = b"#*$%&|<>"
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(words: list[bytes]) -> np.ndarray:
    """At each word, the length in words of the longest repeat that starts there.

    Prefix doubling sorts the suffixes: after round ``k`` they are ranked by their first
    ``2**k`` words.  The kept ranks give the common prefix of neighbours in the suffix
    array, and the longer one of a suffix's two neighbours is its longest repeat.
    """
    n = len(words)
    ids: dict[bytes, int] = {}
    rank = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    ranks, step, top = [rank], 1, len(ids)
    order = np.argsort(rank, kind="stable")
    while top < n:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = new
        ranks.append(rank)
        step, top = 2 * step, int(new[-1]) + 1
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = np.zeros(len(common), bool)
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        # Ranks of suffixes shorter than the step differ from all longer ones.
        for x in (common, a, b):
            x[same] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(lengths: np.ndarray, least: int) -> int:
    """Words in the union of all repeats of ``least`` words or more."""
    starts = np.flatnonzero(lengths >= least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths[starts], -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_figures(text: bytes, window: int) -> tuple[int, ...]:
    """The figures named in ``COLUMNS`` of one UTF-8 text."""
    words = text.split()
    lengths = repeat_lengths(words)
    letters = b"".join(words)
    lines = [x for x in text.split(b"\n") if x.split()] if b"\n" in text else []
    return (len(words), len(letters.decode()), sum(map(letters.count, (bytes([c]) for c in SYMBOLS))),
            len(lines) - len(set(lines)), covered(lengths, window), int(lengths.max(initial=0)))


def quality_rules(documents: DataFrame, window: int = 8, least_words: int = 20,
                  most_repeated: float = 0.30, longest_repeat: int = 100) -> DataFrame:
    """One row per document: its figures, ``base_failed`` and ``kept``.

    Words part at ASCII white space.  ``n_repeat_words`` counts the words covered by
    repeats of ``window`` words or more, overlapping ones included.  A text fails the base
    rules with fewer than ``least_words`` words or more than the share ``most_repeated``
    of repeated words.  Of the rest, those are kept whose longest repeat has at most
    ``longest_repeat`` words.  A null or empty text has no words and fails.  Repeated rows
    are judged one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_figures(t, window) for t in utf8_texts(batch.column(1))], np.int64)
            columns = [pa.array(x) for x in found.reshape(-1, len(COLUMNS)).T.copy()]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", *COLUMNS])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    figures = rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COLUMNS))
    percent = round(100 * most_repeated)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > percent * F.col("n_words"))
    return (figures.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("longest_repeat") <= longest_repeat)))
