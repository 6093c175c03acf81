"""A profile table laid out so that looking up players or a tier reads little of it.

Plain Parquet has no indexes, but its readers skip what cannot match.  Players are dealt
into parts by a hash of their name, one folder each, so a name leads to one folder.  In a
part, rows are sorted by tier, whose least and greatest values then rule out most row
groups when a tier is looked up, and a Bloom filter of each row group's players rules out
most of them when a name is.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

#: Rows that a part holds on average: a file of some 100 MB.
PART_ROWS = 1_000_000
ROW_GROUP_BYTES = 16 << 20


def _part_of(player: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(player), parts).cast("int")


def write_lookup_table(profiles: DataFrame, path: str, part_rows: int = PART_ROWS,
                       row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``profiles`` to the new folder ``path``; rows without a player or tier are kept.

    The number of parts follows the number of rows and is part of the folder names, so
    readers need not be told.
    """
    parts = -(-profiles.count() // part_rows) or 1
    rows = profiles.withColumn("part", _part_of(F.col("player"), F.lit(parts)))
    (rows.repartition(parts, "part").sortWithinPartitions("part", "tier", "player")
     .write.partitionBy("part")
     .option("parquet.bloom.filter.enabled#player", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.block.size", row_group_bytes)
     .parquet(f"{path}/parts={parts}"))


def _table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # With a given schema an empty table can be read too.
    return spark.read.schema(StructType([*schema.fields]).add("parts", IntegerType()).add("part", IntegerType())).parquet(path)


def read_players(spark: SparkSession, path: str, names, schema: StructType) -> DataFrame:
    """The rows of exactly these players, from their parts only; ``schema`` is that of the profiles."""
    folders = reduce(Column.__or__, (F.col("part") == _part_of(F.lit(n), F.col("parts")) for n in names), F.lit(False))
    found = _table(spark, path, schema).where(folders & F.col("player").isin(list(names)))
    return found.drop("parts", "part")


def read_tier(spark: SparkSession, path: str, tier: str, schema: StructType) -> DataFrame:
    """The rows of exactly this tier, from the row groups that can hold it."""
    return _table(spark, path, schema).where(F.col("tier") == F.lit(tier)).drop("parts", "part")
