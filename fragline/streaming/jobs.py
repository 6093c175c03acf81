"""Structured Streaming jobs over the stats topic.

All jobs read a stream with the Kafka source columns (see
``sources.topic.read_topic_stream``), keep their progress in a checkpoint,
and write each micro-batch from the executors into a ``BatchTable``.

* ``start_profile_stream`` keeps the field-merged profiles current, and the rejected messages
  apart.  It has no state of its own: each micro-batch is decoded once, reduced to one change per
  player, and applied to a ``ProfileTable``.  Arrival order, batch boundaries, duplicate
  deliveries and replays do not matter because every field keeps its place in message order.
* ``start_split_stream`` parts valid messages, which it passes on as records,
  from rejected ones, which it writes with a reason.
* ``start_enrich_stream`` appends each message's fourteen-column enriched
  record (the streaming job's zero-safe metrics) every trigger.
* ``start_typed_latest_stream`` keeps each player's latest enriched row whole.
* ``start_topic_decode_stream`` exposes identity, broker time and decoded text.

Append sinks keep the message identity next to the row; duplicate
deliveries within a batch are dropped in the batch, and the readers drop
those that arrive in different batches, so no unbounded de-duplication
state is kept.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fragline.operators import messages as M
from fragline.operators import records as R
from fragline.operators import repair as RP
from fragline.operators import versions as V
from fragline.operators.metrics import with_zero_safe_metrics
from fragline.schemas import ENRICHED_COLUMNS, MESSAGE_ID
from fragline.sources.tables import spread
from fragline.streaming.offset_ranges import OffsetRanges, next_offsets
from fragline.streaming.profile_table import POSITIONS, ProfileTable
from fragline.streaming.sinks import AVAILABLE_NOW, BatchTable, first_batch

ENRICHED_SCHEMA = T.StructType([T.StructField(c, {
    "player": T.StringType(), "tier": T.StringType(), "processing_time": T.TimestampType()}.get(c, T.DoubleType()))
    for c in ENRICHED_COLUMNS])
REJECTED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.BinaryType())])
LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("n", T.LongType())])


def _start(df: DataFrame, sink, checkpoint: str, mode: str, trigger: dict, name: str = None):
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---- profiles (field-level upsert) --------------------------------------------------

def start_profile_stream(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                         store: DataFrame = None, rejected_path: str = None,
                         then: Callable[[ProfileTable, SparkSession, int], None] = None):
    """Merge the valid messages into the profile table, and write the others to ``rejected_path``.

    ``then`` is called with the table after every micro-batch, and again if that is retried.

    The table starts from the stored profiles, if ``store`` is given.  A stream with an empty
    checkpoint goes on where the table ends: messages before its positions are not read again.
    """
    spark, table = messages.sparkSession, ProfileTable(table_path)
    if store is not None:
        table.begin(store)
    first = first_batch(spark, checkpoint, table.changes)
    if first:
        messages = after_positions(messages, table.reached(spark, first).collect())

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A row per partition of the topic.
        read = next_offsets(batch).collect()
        positions = spark.createDataFrame([(r["topic"], r["partition"], r["next"]) for r in read], POSITIONS)
        rows = R.judged_records(spread(batch, sum(r["n"] for r in read)))
        if rejected_path:
            rows.persist()
        try:
            if rejected_path:
                rejected = rows.where("reason IS NOT NULL").select(*MESSAGE_ID, "reason", "value", "key", "seq")
                BatchTable(rejected_path).write(M.one_per_message(rejected), first + batch_id)
            # Positions need no decode, so without rejected messages the records are read once and not kept.
            table.write(V.message_changes(rows.where("reason IS NULL")), first + batch_id, positions)
        finally:
            rows.unpersist()
        if then:
            then(table, spark, first + batch_id)

    return _start(messages, sink, checkpoint, "append", trigger)


def repair_rejected(spark: SparkSession, table_path: str, rejected_path: str, repaired_path: str) -> None:
    """Repair what ``start_profile_stream`` rejected, and merge it into the profile table.

    ``repaired_path`` gets a row for every rejected message, as ``operators.repair`` states.
    """
    table = ProfileTable(table_path)
    found = BatchTable(f"{repaired_path}_messages")
    found.write(RP.repaired_messages(M.one_per_message(BatchTable(rejected_path).read(spark))), 0)
    messages = found.read_batches(spark, [0])
    table.write_late(RP.changes_of(messages))
    RP.with_applied(messages, table.read_changes(spark)).write.mode("overwrite").parquet(repaired_path)


def after_positions(messages: DataFrame, positions: list) -> DataFrame:
    """``messages`` from the ``next`` offset of each ``topic`` and ``partition`` on.

    There is a condition per partition of the topic, each a plain comparison, so that a source
    of files skips what lies before.
    """
    reached = F.lit(False)
    for p in positions:
        reached = reached | (F.col("topic") == p["topic"]) & (F.col("partition") == p["partition"]) & (F.col("offset") < p["next"])
    return messages.where(~reached)


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """The current profiles of a profile stream's table."""
    return ProfileTable(table_path).read(spark)


# ---- valid and rejected messages ------------------------------------------------------

def start_split_stream(messages: DataFrame, valid_path: str, rejected_path: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW):
    """Decode each message once; pass the valid ones on as records, and keep the rejected ones.

    ``rejected_path`` gets topic, partition, offset, reason and value.  The records in
    ``valid_path`` are there at least once: a batch that is retried adds them again, which
    does not change what is merged from them.
    """
    rejected = BatchTable(rejected_path)
    judged = R.judged_records(messages)
    record = judged.select(*R.RECORD_COLUMNS)
    spark = messages.sparkSession
    spark.createDataFrame([], record.schema).write.mode("append").parquet(valid_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            bad = rows.where("reason IS NOT NULL").select(*MESSAGE_ID, "reason", "value")
            rejected.write(M.one_per_message(bad), batch_id)
            rows.where("reason IS NULL").select(*record.columns).write.mode("append").parquet(valid_path)
        finally:
            rows.unpersist()

    return _start(judged, sink, checkpoint, "append", trigger)


def read_once_per_message(spark: SparkSession, table_path: str, columns, schema=None) -> DataFrame:
    rows = BatchTable(table_path).read(spark, schema)
    return M.one_per_message(rows).select(*columns)


# ---- enrichment (stateless) -------------------------------------------------------

def enriched_records(messages: DataFrame, keep_identity: bool = True) -> DataFrame:
    """The streaming job's record per message: typed decode, zero-safe metrics,
    ``processing_time`` of the micro-batch (a batch query's start time)."""
    decoded = M.with_document(messages)
    typed = decoded.select(*MESSAGE_ID, M.message_order(decoded).alias("seq"), *M.typed_columns())
    enriched = with_zero_safe_metrics(typed).withColumn("processing_time", F.current_timestamp())
    ident = list(MESSAGE_ID) + ["seq"] if keep_identity else []
    return enriched.select(*ident, *ENRICHED_COLUMNS)


def start_enrich_stream(messages: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW, log_path: str = None):
    """Append each message's enriched record every trigger; log non-empty batch sizes."""
    spark, table = messages.sparkSession, BatchTable(table_path)
    written, log = OffsetRanges(f"{table_path}/_offsets"), BatchTable(log_path) if log_path else None
    first = first_batch(spark, checkpoint, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        number, brought = first + batch_id, Observation()
        # The log counts what the batch brought, delivered before or not.
        rows = M.one_per_message(enriched_records(spread(batch))).observe(brought, F.count(F.lit(1)).alias("n"))
        table.write(written.new(rows, number).drop("seq"), number)
        written.add(table.read_batches(spark, [number]), number)
        if log is not None:
            log.write(spark.createDataFrame([(number, brought.get["n"])], LOG_SCHEMA), number)

    return _start(messages, sink, checkpoint, "append", trigger)


def read_enriched(spark: SparkSession, table_path: str) -> DataFrame:
    """The enriched records; the table holds each message once."""
    return BatchTable(table_path).read(spark, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


# ---- latest enriched row per player -----------------------------------------------

def start_typed_latest_stream(messages: DataFrame, table_path: str, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW):
    """Keep each player's latest enriched row whole (its NULLs overwrite); skip empty batches."""
    table = BatchTable(table_path)
    enriched = enriched_records(messages)
    row = F.struct(*[F.col(c) for c in ENRICHED_COLUMNS if c != "player"], F.col("seq"))
    state = enriched.groupBy("player").agg(F.max_by(row, F.col("seq")).alias("_r"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("player", "_r.*").persist()
        try:
            if rows.isEmpty():
                return
            table.write(rows, batch_id)
        finally:
            rows.unpersist()

    return _start(state, sink, checkpoint, "update", trigger)


def read_typed_latest(spark: SparkSession, table_path: str) -> DataFrame:
    rows = BatchTable(table_path).read(spark, T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("seq", T.BinaryType())]))
    row = F.struct(*[F.col(c) for c in ENRICHED_COLUMNS if c != "player"])
    return (rows.groupBy("player").agg(F.max_by(row, F.col("seq")).alias("_r"))
            .select("player", "_r.*"))


# ---- topic read and decode --------------------------------------------------------

def topic_text(messages: DataFrame) -> DataFrame:
    return messages.select(*MESSAGE_ID, F.col("timestamp").alias("broker_time"),
                           F.col("key").cast("string").alias("key_text"),
                           F.col("value").cast("string").alias("value_text"))


def start_topic_decode_stream(messages: DataFrame, table_path: str, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW):
    table = BatchTable(table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(M.one_per_message(batch), batch_id)

    return _start(topic_text(messages), sink, checkpoint, "append", trigger)


# ---- CSV exports to the topic -----------------------------------------------------

def start_csv_publisher(files: DataFrame, root: str, topic_dir: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW):
    """Publish the data rows of CSV export files as they arrive, one message per row.

    ``files`` is a stream of their lines (``path``, ``size``, ``part``, ``line`` and optionally
    ``file_name``; see ``sources.csv_exports.stream_export_files``).  Each
    file is read once (the checkpoint records which); its lines are
    validated and typed per file, and the messages are appended to the topic
    with the file name and line number beside them.
    """
    from fragline.operators.encode import csv_message_values
    from fragline.sources.csv_exports import numbered_lines, validated_rows

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = validated_rows(numbered_lines(batch, root))
        stamp = F.unix_micros(F.current_timestamp()) / F.lit(1e6)
        values = csv_message_values(rows, stamp)
        out = values.select("file_name", "line_no", F.lit(None).cast("binary").alias("key"),
                            "value", F.lit("match-stats").alias("topic"))
        BatchTable(topic_dir).write(out, batch_id)

    return _start(files, sink, checkpoint, "append", trigger)
