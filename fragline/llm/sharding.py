"""Sharding by extendible hashing: buckets split on another hash bit until each fits.

A document's address is a string of hash bits.  A shard is named by the address prefix
that its documents share, so only the ancestors of a crowded region are split and all
other shards keep their name as the corpus grows.  The directory lists the hash cells of
one depth with the shard of each; cells that are still too large go one level deeper.
"""

import math

from pyspark.sql import Column, DataFrame, functions as F

from fragline.llm.storage import stored

#: Bits looked at beyond those that an even spread needs, and at each further level.
SPARE_BITS = 4
ADDRESS_BITS = 128


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(value), 64, "0")


def addressed(documents: DataFrame) -> DataFrame:
    """Each row as a struct ``row``, with its ``address`` and the ``bytes`` of its text.

    The first half of the address comes from the id, the second from the row's place in
    the table.  The latter only parts rows that share an id.
    """
    place = F.xxhash64(F.monotonically_increasing_id())
    return documents.select(F.struct("*").alias("row"),
                            F.concat(_bits(F.xxhash64("doc_id")), _bits(place)).alias("address"),
                            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))


def directory_level(sizes: DataFrame, depth: int, most_bytes: int) -> DataFrame:
    """``(cell, shard)`` for the cells of ``depth`` bits; ``shard`` is null where none fits.

    The shard is the shortest prefix whose rows fit into ``most_bytes`` together.  A row
    that is larger alone gets a shard of its own.
    """
    cells = sizes.groupBy(F.substring("address", 1, depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    prefixes = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("length"))
    prefixes = prefixes.withColumn("shard", F.expr("substring(cell, 1, length)"))
    fitting = prefixes.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).where(
        (F.col("bytes") <= most_bytes) | (F.col("rows") == 1)).select("shard", F.lit(True).alias("fits"))
    return prefixes.join(fitting, "shard", "left").groupBy("cell").agg(
        F.min_by(F.when(F.col("fits"), F.col("shard")), F.when(F.col("fits"), F.col("length"))).alias("shard"))


def with_shards(documents: DataFrame, most_bytes: int) -> DataFrame:
    """``documents`` with a column ``shard``; the texts of a shard have ``most_bytes`` at most.

    Only a text that is larger by itself exceeds the limit, alone in its shard.  Null texts
    have no bytes.  Rows without an id or with a repeated one are spread like all others if
    they crowd a shard; for these, ``documents`` should be a stored table, whose rows keep
    their places.  A column of the name ``shard`` is replaced.
    """
    rows = addressed(documents)
    sizes = stored(rows.select("address", "bytes"), "sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(1.0, total / most_bytes)))) + SPARE_BITS
    out = rows.withColumn("shard", F.lit(None).cast("string"))
    while True:
        level = stored(directory_level(sizes, depth, most_bytes), "directory")
        found = level.select(F.col("cell").alias("of"), F.col("shard").alias("at"))
        out = out.join(found, F.substring("address", 1, depth) == F.col("of"), "left").select(
            "row", "address", F.coalesce("shard", "at").alias("shard"))
        crowded = level.where("shard IS NULL").select("cell")
        if depth >= ADDRESS_BITS or crowded.isEmpty():
            names = [c for c in documents.columns if c != "shard"]
            return out.select(*(F.col("row")[c].alias(c) for c in names), "shard")
        sizes = sizes.join(crowded, F.substring("address", 1, depth) == F.col("cell"), "left_semi")
        depth = min(ADDRESS_BITS, depth + 2 * SPARE_BITS)
