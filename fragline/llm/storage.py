"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from pyspark.sql import DataFrame

from fragline.streaming.sinks import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back.

    The plan that follows starts from the written table, so an executor lost later
    costs one reread and not the whole computation.
    """
    path = new_work_dir(df.sparkSession, f"corpus/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
