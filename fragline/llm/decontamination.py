"""Benchmark decontamination: find test items in documents, a few edits apart or not at all.

An item of ``n`` characters may differ by ``n // chars_per_edit`` edits.  Cut into one
piece more than that, it must leave at least one piece untouched.  So the pieces of all
items are searched for exactly, in one pass over each document, and each hit is verified
with Myers' bit-parallel edit distance around it.
"""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 8 << 20


def normal(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length that make up ``item``, with their offsets."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance, 0
    for at, c in enumerate(text, 1):
        eq = where.get(c, 0)
        level = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & last) - bool(fall & last)
        if distance < best[0]:
            best = distance, at
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(level | rise)) & full, rise & level & full
    return best


class ItemSearch:
    """Searches texts for a bounded block of items."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self.items = [(item_id, text, len(text) // chars_per_edit) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, edits, end)`` of the best match of each item that ``text`` holds."""
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                _, item, edits = self.items[k]
                start = end + 1 - length - offset
                if (k, start) in tried or best.get(k, (edits + 1,))[0] == 0:
                    continue
                tried.add((k, start))
                low = max(0, start - edits)
                if text.startswith(item, max(0, start)):
                    best[k] = 0, start + len(item)
                    continue
                distance, at = best_match(item, text[low:max(0, start + len(item) + edits)])
                if distance <= edits and distance < best.get(k, (edits + 1,))[0]:
                    best[k] = distance, low + at
        for k, (distance, at) in best.items():
            yield self.items[k][0], distance, at


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items with a text, normalised, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for k in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = sorted({(-1 if i is None else i, normal(text)) for i, text in mine.toLocalIterator()})
        if found := [x for x in found if x[1]]:
            yield found


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, chars_per_edit: int = 20) -> DataFrame:
    """``(doc_id, item_id, edits, match_end)`` for each document that holds an item.

    Case and white space are levelled on both sides, and ``match_end`` counts characters
    of the levelled text.  Items without text match nothing; an item without an id is
    reported as -1.  Items shorter than ``chars_per_edit`` characters must occur exactly.
    Repeated documents are reported as often as they are there.
    """
    def search(items: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(items, chars_per_edit)
            for batch in batches:
                rows = [(doc.as_py(), *m) for doc, text in zip(*batch.columns)
                        for m in finder.matches(normal(text.as_py()))]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, r)) for r in rows], schema=schema)
        return run

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()),
                        ("edits", pa.int32()), ("match_end", pa.int64())])
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = rows.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int, match_end long")
    for items in item_blocks(benchmark):
        out = out.union(rows.mapInArrow(search(items), out.schema))
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame, chars_per_edit: int = 20) -> DataFrame:
    """``documents`` without those that hold a benchmark item; a null text holds none."""
    def holds(items: list[tuple[int, str]]):
        def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = ItemSearch(items, chars_per_edit)
            for batch in texts:
                yield pa.array([next(finder.matches(normal(t.as_py())), None) is not None for t in batch],
                               pa.bool_())
        return F.arrow_udf(run, "boolean")

    for items in item_blocks(benchmark):
        documents = documents.where(~holds(items)("text"))
    return documents
