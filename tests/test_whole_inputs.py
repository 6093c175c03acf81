"""Tables in several files, odd JSON, extreme numbers and repeated deliveries (all made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from fragline.functions.aggregates import exact_mean
from fragline.operators import messages as M
from fragline.plans import jobs
from fragline.schemas import MESSAGE_ID, TOPIC_SCHEMA
from fragline.sources import csv_exports
from fragline.streaming import jobs as S
from fragline.streaming.sinks import BatchTable, await_finished, work_root


def topic(spark, values, first=0):
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode(), "match-stats", 0, first + i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset"))


@pytest.mark.parametrize("job", [jobs.stream_profiles, jobs.message_quarantine, jobs.topic_read_decode])
def test_streams_read_a_table_of_several_files(spark, small, scratch, job):
    spark.read.parquet(f"{small}/stat_messages.parquet").repartition(3).write.parquet(f"{scratch}/stat_messages.parquet")
    one, many = job(spark, small), job(spark, scratch)
    assert one.count() == many.count() > 0
    rows = [df.select(F.to_json(F.struct("*")).alias("row")) for df in (one, many)]
    assert rows[0].exceptAll(rows[1]).isEmpty()


@pytest.mark.parametrize("text, reason", [
    ('{"player":"a"}{"x":2}', "bad_json"), ('{"player":"a"} junk }', "bad_json"), ('{"player":"a"}]', "bad_json"),
    ('{"player":"a"},{"player":"b"}', "bad_json"), (b'{"player":"\xff"}', "bad_json"), ('["player"]', "bad_json"),
    ("", "bad_json"), (None, "null_value"), ('{"player":1}', "missing_player"),
    (' {"player":"a"}\n', None), ('{"player":"a","player":"b"}', None)])
def test_a_message_is_one_whole_json_object(spark, text, reason):
    row = M.with_validity(topic(spark, [text])).select("reason", "player").first()
    assert row["reason"] == reason
    assert row["player"] == (None if reason else "b" if "b" in text else "a")


def test_numbers_keep_their_spelling(spark):
    text = ('{"player":"a \\" 1.50","kills":1.50,"z":1e3,"y":0.10,"meta":{"kills":7.0,"n":[1.0,-2E+5]},'
            '"note":"say: 1.50, 2","w":-Infinity,"v":NaN,"u":null,"t":true,"s":""}')
    fields = M.valid_messages(topic(spark, [text])).select(M.member_texts()).first()[0]
    assert fields == {"player": 'a " 1.50', "kills": "1.50", "z": "1e3", "y": "0.10", "w": "-Infinity", "v": "NaN",
                      "meta": '{"kills":7.0,"n":[1.0,-2E+5]}', "note": "say: 1.50, 2", "u": None, "t": "true", "s": ""}


@pytest.mark.parametrize("values, mean", [
    ([math.inf, 2.0], math.inf), ([-math.inf, 2.0], -math.inf), ([1e15, 0.0], 5e14), ([1e300, 1e300], 1e300),
    ([0.1, 0.2, None, math.nan], 0.15), ([None, math.nan], None)])
def test_means_count_every_number(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(exact_mean(F.col("x"))).first()[0] == (mean if mean is None else pytest.approx(mean, rel=1e-15))


def test_each_enriched_message_is_written_once(spark, scratch):
    text = '{"player":"a","kills":4,"deaths":2}'
    table = f"{scratch}/enriched"
    for first in (0, 3, 3):  # three of five messages come again, then all of them
        topic(spark, [text] * 5, first).write.mode("append").parquet(f"{scratch}/stat_messages.parquet")
        await_finished(S.start_enrich_stream(jobs.message_stream(spark, scratch), table, f"{scratch}/checkpoint"))
    rows = BatchTable(table).read(spark)
    assert rows.count() == rows.select(*MESSAGE_ID).distinct().count() == 8 == S.read_enriched(spark, table).count()


def test_an_empty_topic_gives_no_rows(spark, scratch):
    topic(spark, []).write.parquet(f"{scratch}/stat_messages.parquet")
    for job in (jobs.stream_enrich, jobs.typed_stream_latest, jobs.batch_counts):
        assert job(spark, scratch).count() == 0


def test_one_carriage_return_ends_a_line(spark):
    line = ",".join("0123456789") + "\r\r"
    lines = spark.createDataFrame([(1, "f", 2, line)], "line_id long, file_name string, line_no int, line string")
    assert csv_exports.validated_rows(lines).first()["damage"] == "9\r"


def test_a_cluster_needs_a_shared_folder():
    class Cluster:  # stands for a session on a cluster that names no checkpoint folder
        conf = {"spark.checkpoint.dir": None}
        sparkContext = type("Context", (), {"master": "yarn", "getCheckpointDir": staticmethod(lambda: None)})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(Cluster)
