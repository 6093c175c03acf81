"""Reading the stored tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
name only the columns a job uses so that the scan reads nothing else, and
spread a scan that yields fewer partitions than the cluster has cores (a
small file with one row group) so the parse that follows runs in parallel.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


#: A task that decodes and merges messages sorts them in memory, so it gets no more than about so many.
ROWS_OF_TASK = 250_000


def spread(df: DataFrame, rows: int = 0) -> DataFrame:
    """Spread a batch scan over all cores when it has fewer partitions than cores.

    If its number of ``rows`` is given, no partition is left with many more than ``ROWS_OF_TASK``.

    Large inputs already have one partition per file split and pass through
    untouched; only small, unsplittable inputs pay the extra (round-robin,
    retry-safe) shuffle.
    """
    least = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_OF_TASK))
    if df.rdd.getNumPartitions() < least:
        return df.repartition(least)
    return df
