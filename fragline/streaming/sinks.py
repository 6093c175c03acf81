"""Sinks and working folders for the streaming jobs.

``BatchTable`` is a table written one micro-batch at a time: batch ``N``
goes to ``<path>/batch_id=N`` with overwrite, so a batch that is retried
after a failure (same id, same input, recorded in the checkpoint) replaces
its own output instead of adding to it.  Readers see every batch through
partition discovery and resolve "latest per key" themselves (merge on read),
which is what lets an upsert work on plain Parquet with no MERGE statement.

Working folders (checkpoints and sink tables) live under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``.  A local session that
names none gets a fresh local folder; on a cluster that is an error.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="fragline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` (checkpoint and sink tables)."""
    return f"{work_root(spark)}/fragline/{job}/{uuid.uuid4().hex}"


class BatchTable:
    """A Parquet table with one partition folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def batches(self, spark: SparkSession) -> list[int]:
        """The numbers of the batches that are written to the end, in order."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id=*/_SUCCESS")
        found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or ())

    def read_batches(self, spark: SparkSession, batches: list[int]) -> DataFrame:
        """Some batches only, with a ``batch_id`` column."""
        folders = [f"{self.path}/batch_id={b}" for b in batches]
        return spark.read.option("basePath", self.path).parquet(*folders)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """All batches with a ``batch_id`` column; an empty frame of ``schema`` when none."""
        if not self.exists(spark):
            if schema is None:
                raise FileNotFoundError(self.path)
            from pyspark.sql import types as T
            full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())])
            return spark.createDataFrame([], full)
        return spark.read.parquet(self.path)


def first_batch(spark: SparkSession, checkpoint: str, table: BatchTable) -> int:
    """The number that the first batch of a stream has in ``table``.

    A stream counts its batches from 0.  One that starts without the checkpoint of the stream
    before it must not write over that one's batches, so it counts on from them.  The number is
    kept with the checkpoint, for the restarts of the same stream.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/first_batch")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        return spark.read.schema("first long").csv(path.toString()).first()["first"]
    begun = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/metadata"))
    first = 0 if begun else max(table.batches(spark), default=-1) + 1
    out = fs.create(path, True)
    out.writeBytes(f"{first}\n")
    out.close()
    return first


def run_until_caught_up(query) -> None:
    """Wait until the query has processed everything available, then stop it.

    An exception inside a micro-batch fails the query (and is raised here);
    it is never swallowed, so a failed write is retried from the checkpoint
    on the next start instead of being counted as done.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def await_finished(query) -> None:
    """Wait for a query started with the available-now trigger; raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


TEN_SECONDS = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}
