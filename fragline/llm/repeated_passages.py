"""Passages that documents share word for word, found with fixed-block anchors.

Every document is cut into blocks of ``BLOCK`` words, which go into an index.  A passage of
``2 * BLOCK - 1`` words or more holds a whole block of any document it also stands in, so
each rolling window of ``BLOCK`` words is looked up in the index.  Around a hit the exact
repeat is settled with the passage windows themselves: of all documents with a window, the
one with the smallest id keeps it, and the overlapping windows of the others make up the
maximal repeats.

The index is a bitmap of fixed size, so it can be sent to every task.  It never misses a
block.  When very many blocks fill it, more windows are compared, and the result stays
the same.
"""

import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from fragline.llm.words import utf8_texts

BLOCK = 7
#: Bits of the index as a power of two, those of one segment, and the bits set per block.
INDEX_BITS, SEGMENT_BITS, BITS_PER_BLOCK = 29, 20, 2
FACTOR, OTHER_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int, factor: np.uint64 = FACTOR) -> np.ndarray:
    """A hash of each run of ``size`` words; another ``factor`` gives an independent one."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * factor + words[k:k + n]
    return out ^ out >> np.uint64(32)


def index_bits(blocks: np.ndarray) -> np.ndarray:
    """The bits that stand for each block in the index: one row for each of them."""
    turned = [blocks * (FACTOR + np.uint64(2 * k)) >> np.uint64(64 - INDEX_BITS) for k in range(BITS_PER_BLOCK)]
    return np.array(turned).astype(np.int64)


class BlockIndex:
    """Which blocks occur, and which occur more than once; packed until a task looks one up."""

    def __init__(self, segments: dict[int, tuple[bytes, bytes]]):
        self.segments = segments

    def __reduce__(self):
        return BlockIndex, (self.segments,)

    @cached_property
    def maps(self) -> np.ndarray:
        """The bitmap of all blocks and that of those which are there twice."""
        size = 1 << SEGMENT_BITS - 3
        maps = np.zeros((2, 1 << INDEX_BITS - 3), np.uint8)
        for segment, both in self.segments.items():
            for k, packed in enumerate(both):
                maps[k, segment * size:(segment + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
        return maps

    def hits(self, windows: np.ndarray) -> np.ndarray:
        """Whether each rolling window of a document is a block elsewhere.

        The document's own blocks are in the index too, so they must be there twice.
        """
        once, twice = self.maps
        bits = index_bits(windows)
        found = (once[bits >> 3] >> (bits & 7) & 1).all(axis=0)
        own = bits[:, ::BLOCK]
        found[::BLOCK] = (twice[own >> 3] >> (own & 7) & 1).all(axis=0)
        return found


def block_index(documents: DataFrame) -> BlockIndex:
    """The index of all blocks of ``documents``; only its fixed-size bitmaps reach the driver."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_hashes(word_hashes(t), BLOCK)[::BLOCK] for t in utf8_texts(batch.column(0))]
            bits = np.sort(index_bits(np.concatenate([np.zeros(0, np.uint64), *found])), axis=None)
            third = np.concatenate((np.zeros(2, bool), bits[2:] == bits[:-2]))[:len(bits)]
            bits = bits[~third]  # twice is as good as often
            segments, starts = np.unique(bits >> SEGMENT_BITS, return_index=True)
            places = np.split((bits & (1 << SEGMENT_BITS) - 1).astype(np.uint32), starts[1:]) if len(bits) else []
            yield pa.record_batch([pa.array(segments.astype(np.int32)), pa.array([p.tobytes() for p in places], pa.binary())],
                                  names=["segment", "places"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, places in zip(*(c.to_pylist() for c in batch.columns)):
                counts = seen.setdefault(segment, np.zeros(1 << SEGMENT_BITS, np.uint8))
                new = np.bincount(np.frombuffer(places, np.uint32), minlength=len(counts))
                np.minimum(counts + new, 2, out=counts, casting="unsafe")
        for segment, counts in seen.items():
            maps = [zlib.compress(np.packbits(counts >= n, bitorder="little"), 1) for n in (1, 2)]
            yield pa.record_batch([pa.array([segment], pa.int32()), pa.array(maps[:1]), pa.array(maps[1:])],
                                  names=["segment", "once", "twice"])

    found = documents.select("text").mapInArrow(blocks, "segment int, places binary").repartition("segment")
    rows = found.mapInArrow(merged, "segment int, once binary, twice binary").collect()
    return BlockIndex({r["segment"]: (bytes(r["once"]), bytes(r["twice"])) for r in rows})


def repeats(documents: DataFrame, passage_words: int) -> DataFrame:
    """``(doc_id, start, length)``: runs of windows that a document of a smaller id has too.

    Of the documents in a batch, the one with the smallest id owns a window, and the window
    is a repeat in the others.  Only owners meet those of other batches.  So a passage that
    a third of all documents share sends one row per batch to its group.  Windows are told
    apart by 96 bits of hash, enough for some 10^13 of them.
    """
    index = documents.sparkSession.sparkContext.broadcast(block_index(documents))
    reach = passage_words - BLOCK + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for doc, text in enumerate(utf8_texts(batch.column(1))):
                words = word_hashes(text)
                if len(words) >= passage_words:
                    hits = np.concatenate(([0], np.cumsum(index.value.hits(window_hashes(words, BLOCK)))))
                    starts = np.flatnonzero(hits[reach:] > hits[:-reach])
                    more = window_hashes(words, passage_words, OTHER_FACTOR)[starts].astype(np.uint32)
                    found.append((window_hashes(words, passage_words)[starts], more, starts, np.full(len(starts), doc)))
            window, more, start, doc = map(np.concatenate, zip(*found))
            ids = np.asarray(batch.column(0))[doc]
            order = np.lexsort((ids, more, window))
            first = np.ones(len(order), bool)
            first[1:] = (np.diff(window[order]) != 0) | (np.diff(more[order]) != 0)
            owner = np.empty_like(ids)
            owner[order] = ids[order][np.flatnonzero(first)][np.cumsum(first) - 1]
            repeat = owner < ids
            after = np.concatenate(([False], repeat[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1)))[:len(doc)]
            rows = np.flatnonzero(~(repeat & after))  # owners, and where runs of repeats start
            length = np.where(repeat[rows], np.diff(np.append(rows, len(doc))), 0)
            yield pa.record_batch([pa.array(window[rows].view(np.int64)), pa.array(more[rows].view(np.int32)), pa.array(ids[rows]),
                                   pa.array(start[rows]), pa.array(length)], names=["window", "more", "doc_id", "start", "length"])

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.mapInArrow(run, "window long, more int, doc_id long, start long, length long")
    # Settled runs need no group: their keys are spread.
    key = F.when(F.col("length") > 0, F.xxhash64("window", "doc_id", "start")).otherwise(F.col("window"))
    rows = rows.withColumn("first", F.min("doc_id").over(Window.partitionBy(key, "more", F.col("length") > 0)))
    return rows.where("length > 0 OR doc_id > first").select("doc_id", "start", F.greatest("length", F.lit(1)).alias("length"))


def without_repeats(documents: DataFrame, passage_words: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``documents``.

    A word goes if it is in a run of ``passage_words`` words that also stands in a document
    of a smaller id.  ``kept`` holds the other words, one space apart.  Words part at ASCII
    white space; a null text has none.  Rows without an id keep all words, and take none
    from others.  Rows that repeat an id are taken for copies of one document.
    ``passage_words`` must be at least ``2 * BLOCK - 1``.
    """
    if passage_words < 2 * BLOCK - 1:
        raise ValueError(f"passages need {2 * BLOCK - 1} words or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(utf8_texts(batch.column(1)), batch.column(2)):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int64)
                for r in runs.as_py() or ():
                    edges[r["start"]] += 1
                    edges[r["start"] + r["length"] + passage_words - 1] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                rows.append((len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep)).decode()))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    runs = repeats(documents, passage_words).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("start", "length")).alias("runs"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.join(runs, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")
