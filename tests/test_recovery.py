"""Streams whose checkpoint is lost, and the ranges of offsets that tables hold."""

import random

from pyspark.sql import functions as F

from fragline.plans import jobs
from fragline.schemas import TOPIC_SCHEMA
from fragline.sources import tables
from fragline.streaming import jobs as S
from fragline.streaming.sinks import BatchTable


def comparable(df):
    return sorted((tuple("NaN" if v != v else sorted(v.items(), key=repr) if isinstance(v, dict) else v for v in r)
                   for r in df.collect()), key=repr)


def test_positions_reach_the_scan_of_a_file_source(spark, small, capsys):
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(f"{small}/stat_messages.parquet")
    positions = [{"topic": "match-stats", "partition": p, "next": 20} for p in (0, 1)]
    rest = S.after_positions(messages, positions)
    rest.explain()
    assert "offset" in capsys.readouterr().out.split("PushedFilters")[1].split("ReadSchema")[0]
    assert rest.count() == messages.where("partition = 2 OR offset >= 20").count() < messages.count()


def test_enriched_messages_are_kept_when_the_checkpoint_is_lost(spark, small, scratch):
    for run in range(2):
        S.start_enrich_stream(jobs.message_stream(spark, small), f"{scratch}/enriched", f"{scratch}/checkpoint{run}").awaitTermination()
    assert BatchTable(f"{scratch}/enriched").batches(spark) == [0, 1]
    assert S.read_enriched(spark, f"{scratch}/enriched").count() == jobs.project_output(spark, small).count()


def test_a_task_gets_a_limited_number_of_messages(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_OF_TASK", 20)
    most, decode = [], S.R.judged_records

    def counted(rows):
        by_task = rows.groupBy(F.spark_partition_id().alias("task")).count()
        most.append(by_task.agg(F.max("count")).first()[0])
        return decode(rows)

    monkeypatch.setattr(S.R, "judged_records", counted)
    S.start_profile_stream(jobs.message_stream(spark, small), f"{scratch}/profiles", f"{scratch}/checkpoint").awaitTermination()
    assert most and max(most) <= 21
