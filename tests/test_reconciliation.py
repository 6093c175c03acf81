"""The profile table against the exports, recomputed player by player."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fragline.operators.reconciliation import merged_by_day
from fragline.operators.records import message_records


def test_messages_of_a_day_are_merged_before_the_exports_meet_them(spark):
    """Made-up messages of one player: two before midnight (UTC), one after."""
    sent = [('{"player": "a", "kills": 1, "deaths": 2}', "2026-09-01 10:00:00"), ('{"player": "a", "kills": 3}', "2026-09-01 23:59:59"),
            ('{"player": "a", "deaths": 4}', "2026-09-02 00:00:00")]
    messages = spark.createDataFrame([(t.encode(), "t", 0, i, at) for i, (t, at) in enumerate(sent)],
                                     "value binary, topic string, partition int, offset long, at string")
    records = message_records(messages.withColumn("timestamp", F.to_timestamp(F.concat("at", F.lit("+00:00")))), rounded=False)
    days = merged_by_day(records).orderBy("seq").select("player", "kills", "deaths").collect()
    assert [tuple(r) for r in days] == [("a", 3.0, 2.0), ("a", None, 4.0)]
