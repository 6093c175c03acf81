"""Streaming jobs give the batch results, across restarts, out-of-order files and replays."""

import os

from pyspark.sql import functions as F
from fragline.operators import records as R
from fragline.plans import jobs
from fragline.schemas import ENRICHED_COLUMNS, TOPIC_SCHEMA
from fragline.streaming import jobs as S
from fragline.streaming.sinks import AVAILABLE_NOW


def _plain(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _rows(df):
    """Rows as comparable tuples (NaN equal to NaN), in a fixed order."""
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def _stream(spark, source):
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(source)


def test_profile_stream_equals_batch_across_restart_and_disorder(spark, small, scratch):
    msgs = spark.read.parquet(f"{small}/stat_messages.parquet")
    source = os.path.join(scratch, "source")
    # later messages arrive first, split over several files and two runs
    late = msgs.where(F.col("timestamp") >= F.lit("2026-10-15").cast("timestamp"))
    early = msgs.where(F.col("timestamp") < F.lit("2026-10-15").cast("timestamp"))
    late.repartition(2).write.parquet(source, mode="append")
    table, checkpoint = os.path.join(scratch, "profiles"), os.path.join(scratch, "checkpoint")
    S.start_profile_stream(_stream(spark, source), table, checkpoint, AVAILABLE_NOW).awaitTermination()
    early.repartition(2).write.parquet(source, mode="append")
    msgs.limit(50).write.parquet(source, mode="append")   # duplicate deliveries
    S.start_profile_stream(_stream(spark, source), table, checkpoint, AVAILABLE_NOW).awaitTermination()
    streamed = S.read_profiles(spark, table)
    assert _rows(streamed) == _rows(jobs.merge_profiles(spark, small))


def test_replay_changes_nothing(spark, small, scratch):
    msgs = spark.read.parquet(f"{small}/stat_messages.parquet")
    replay = (msgs.withColumn("offset", F.col("offset") + F.lit(2 ** 40))
                  .withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 120 DAYS")))
    source = os.path.join(scratch, "source")
    msgs.write.parquet(source, mode="append")
    replay.select(*msgs.columns).write.parquet(source, mode="append")
    table, checkpoint = os.path.join(scratch, "profiles"), os.path.join(scratch, "checkpoint")
    S.start_profile_stream(_stream(spark, source), table, checkpoint, AVAILABLE_NOW).awaitTermination()
    assert _rows(S.read_profiles(spark, table)) == _rows(jobs.merge_profiles(spark, small))


def test_enrich_stream_writes_each_message_once(spark, small, scratch):
    table, checkpoint = os.path.join(scratch, "enriched"), os.path.join(scratch, "checkpoint")
    q = S.start_enrich_stream(jobs.message_stream(spark, small), table, checkpoint, AVAILABLE_NOW,
                              log_path=os.path.join(scratch, "log"))
    q.awaitTermination()
    got = S.read_enriched(spark, table).drop("processing_time")
    want = jobs.project_output(spark, small).drop("processing_time")
    assert _rows(got) == _rows(want)
    assert got.columns == [c for c in ENRICHED_COLUMNS if c != "processing_time"]


def test_typed_latest_stream_equals_batch(spark, small, scratch):
    table, checkpoint = os.path.join(scratch, "latest"), os.path.join(scratch, "checkpoint")
    q = S.start_typed_latest_stream(jobs.message_stream(spark, small), table, checkpoint, AVAILABLE_NOW)
    q.awaitTermination()
    got = S.read_typed_latest(spark, table).drop("processing_time")
    assert _rows(got) == _rows(jobs.latest_rows(spark, small))


def test_consumer_upserts_onto_the_store(spark, odd):
    assert _rows(jobs.consumer_profile_upsert(spark, odd)) == _rows(jobs.current_profiles(spark, odd))


def test_records_that_are_read_once_are_not_kept(spark, small, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, *level: kept.append(df) or df)
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{small}/stat_messages.parque[t]")
    S.start_profile_stream(stream, f"{scratch}/profiles", f"{scratch}/checkpoint", AVAILABLE_NOW).awaitTermination()
    assert S.read_profiles(spark, f"{scratch}/profiles").count() > 0 and not kept
