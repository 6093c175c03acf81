"""SimHash near-duplicates: fingerprints, and a binary-trie self-join over them.

A document's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

The join walks pairs of trie nodes together.  A pair starts at zero difference, takes
one more where its two branches part, and is dropped once the error budget is spent.
To spread the trie over a cluster, the 64 bits are cut into ``max_bits + 4`` blocks: two
fingerprints within the budget agree on four blocks at least.  With the blocks dealt into
three sets, two of those four are in one set.  So one trie for every pair of blocks of a
set, with these two on top, needs only the node pairs that share both, and every shared
pair of blocks is a unit of work of its own.  For a budget of 4 that makes 7 tries, each
cut by its first 16 bits.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from fragline.llm.graph import connected_components
from fragline.llm.storage import stored
from fragline.llm.words import utf8_texts

SEED = 42
#: Shingles hashed, and node pairs expanded, at a time.
CHUNK = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the long holds the 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in utf8_texts(batch.column(1))),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))],
                                  names=["doc_id", "fingerprint"])
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label of each component after linking positions ``a`` and ``b``."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        while (new != new[new]).any():
            new = new[new]
        new = new[labels]
        if (new == labels).all():
            return labels
        labels = new


def trie_links(keys: np.ndarray, block_bits: int, max_bits: int) -> np.ndarray:
    """For each of the sorted distinct ``keys``, the position that stands for its group.

    Only pairs equal in their first ``block_bits`` are looked at.  A trie node is a range
    of positions.  Node pairs whose leaves are in one group already need no visit, so a
    dense cluster costs far less than all its pairs.
    """
    n = len(keys)
    labels = np.arange(n)
    tops = keys >> np.uint64(64 - block_bits)
    lows = np.flatnonzero(np.concatenate(([True], tops[1:] != tops[:-1])))
    highs = np.append(lows[1:], n)
    some = highs - lows > 1
    lows, highs = lows[some], highs[some]
    todo = [(63 - block_bits, np.stack([lows, highs, lows, highs, np.zeros_like(lows)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > CHUNK:
            todo += [(bit, pairs[:, at:at + CHUNK]) for at in range(0, pairs.shape[1], CHUNK)]
            continue
        changes = np.cumsum(np.concatenate(([0], labels[1:] != labels[:-1])))
        a0, a2, b0, b2, d = pairs
        one = ((changes[a2 - 1] == changes[a0]) & (changes[b2 - 1] == changes[b0])
               & (labels[a0] == labels[b0]))
        a0, a2, b0, b2, d = pairs[:, ~one]
        leaves = (a2 - a0 == 1) & (b2 - b0 == 1)
        x, y = a0[leaves], b0[leaves]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
        if near.any():
            labels = _joined(labels, x[near], y[near])
        a0, a2, b0, b2, d = (v[~leaves] for v in (a0, a2, b0, b2, d))
        if not len(a0) or bit < 0:
            continue
        ones = np.concatenate(([0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        same = a0 == b0
        below = np.concatenate([np.stack(p) for p in (
            (a0, a1, b0, b1, d), (a1, a2, b1, b2, d), (a0, a1, b1, b2, d + 1))]
            + [np.stack((a1, a2, b0, b1, d + 1))[:, ~same]], axis=1)
        full = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        todo.append((bit - 1, below[:, full]))
    return labels


def with_on_top(fingerprint: Column, i: int, j: int, width: int) -> Column:
    """The fingerprint's bits in another order: first its block ``i``, then the later block ``j``."""
    turned = fingerprint
    if i:
        turned = F.shiftleft(turned, i * width).bitwiseOR(F.shiftrightunsigned(turned, 64 - i * width))
    second, now = 64 - 2 * width, 64 - (j - i + 1) * width
    differing = F.shiftrightunsigned(turned, second).bitwiseXOR(F.shiftrightunsigned(turned, now)).bitwiseAND(
        F.lit((1 << width) - 1).cast("long"))
    return turned.bitwiseXOR(F.shiftleft(differing, second)).bitwiseXOR(F.shiftleft(differing, now))


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes within ``max_bits``; a forest per pair of blocks.

    ``nodes`` is ``(node, fingerprint)`` with distinct fingerprints.
    """
    blocks = max_bits + 4
    width = 64 // blocks
    tries = [(i, j) for i in range(blocks) for j in range(i + 3, blocks, 3)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            last = rest.iloc[-1]
            if len(rest) >= CHUNK:  # all but the last group, which may go on
                going_on = ((rest["trie"] == last["trie"]) & (rest["top"] == last["top"])).to_numpy()
                if not going_on.all():
                    yield from links(rest[~going_on])
                    rest = rest[going_on]
        if rest is not None:
            yield from links(rest)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, part in rows.groupby("trie"):
            keys = part["turned"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            node = part["node"].to_numpy()[order]
            group = trie_links(keys[order], 2 * width, max_bits)
            linked = group != np.arange(len(group))
            yield pd.DataFrame({"a": node[linked], "b": node[group[linked]]})

    turned = F.array(*(with_on_top(F.col("fingerprint"), i, j, width) for i, j in tries))
    rows = nodes.select("node", F.posexplode(turned).alias("trie", "turned"))
    rows = rows.withColumn("top", F.shiftrightunsigned("turned", 64 - 2 * width))
    return (rows.repartition("trie", "top").sortWithinPartitions("trie", "top")
            .mapInPandas(run, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits.  Equal fingerprints count once in the join, so exact
    copies add no work.  A null or empty text has fingerprint zero and is linked like any
    other.  Rows with a null ``doc_id`` get a component only if a document with an id is
    in it.  Repeated rows come back as often as they are there.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    labelled = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, that of the smallest id.

    Of rows that repeat an id one stays.  Rows without an id stay as they are.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = stored(kept, "kept")
    # One plan at every size: the ids grow with the documents, so they are never broadcast.
    once = documents.join(kept.where("rows = 1").select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    repeated = documents.join(kept.where("rows > 1").select("doc_id"), "doc_id", "left_semi")
    unnamed = documents.where("doc_id IS NULL")
    return once.union(repeated.dropDuplicates(["doc_id"])).union(unnamed).select(documents.columns)
