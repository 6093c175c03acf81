"""The stats topic as a batch or streaming source, and publishing to it.

With the Kafka connector on the classpath ``read_topic`` subscribes to a
topic; without it, a folder of Parquet files with the Kafka source columns
(``key, value, topic, partition, offset, timestamp, timestampType``) stands
in for the topic, and new files in the folder are new messages.  Both give
the same columns, so every downstream job is written once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragline.schemas import TOPIC_SCHEMA
from fragline.sources.tables import spread

DEFAULT_TOPIC = "match-stats"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a message log stored as Parquet (a file or a folder)."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(path))


def read_topic_stream(spark: SparkSession, path: str = None, *, bootstrap_servers: str = None,
                      topic: str = DEFAULT_TOPIC, starting_offsets: str = "earliest",
                      max_files_per_trigger: int = None,
                      max_offsets_per_trigger: int = None,
                      min_partitions: int = None) -> DataFrame:
    """Subscribe to the stats topic as a stream.

    ``bootstrap_servers`` selects a Kafka source starting at ``starting_offsets``
    (``min_partitions`` splits a topic with few partitions over more tasks);
    otherwise ``path`` is a folder of Parquet message files read as a file
    stream, each file once, in arrival order (``min_partitions`` then spreads
    the rows with a round-robin shuffle).
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    return stream.repartition(min_partitions) if min_partitions else stream


def as_topic_rows(df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Shape ``key``/``value`` rows as Kafka producer records (topic column added)."""
    return df.select(F.col("key").cast("binary"), F.col("value").cast("binary"),
                     F.lit(topic).alias("topic"))


def publish(df: DataFrame, *, path: str = None, bootstrap_servers: str = None,
            topic: str = DEFAULT_TOPIC, retries: int = 5, retry_backoff_ms: int = 1000,
            keep=()) -> None:
    """Write ``key``/``value`` rows to the topic, one message per row, from the executors.

    Kafka writes retry failed sends ``retries`` times with ``retry_backoff_ms``
    between attempts.  Without Kafka the records are appended as Parquet
    files under ``path`` (a file-stream topic).  ``keep`` names columns that
    travel with each record: as Kafka headers, or as columns of the file topic.
    """
    records = as_topic_rows(df, topic)
    if keep and bootstrap_servers:
        headers = F.array(*[F.struct(F.lit(c).alias("key"),
                                     F.col(c).cast("string").cast("binary").alias("value"))
                            for c in keep])
        records = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"),
                            F.lit(topic).alias("topic"), headers.alias("headers"))
    elif keep:
        records = df.select(*keep, F.col("key").cast("binary"), F.col("value").cast("binary"),
                            F.lit(topic).alias("topic"))
    if bootstrap_servers:
        (records.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic)
         .option("kafka.retries", str(retries))
         .option("kafka.retry.backoff.ms", str(retry_backoff_ms))
         .save())
        return
    records.write.mode("append").parquet(path)
