"""Repair of rejected messages.  All messages are made up, some of them cut short on purpose."""

import json
import pytest
from pyspark.sql import functions as F

from fragline.operators.repair import completed
from fragline.plans import jobs
from fragline.schemas import TOPIC_SCHEMA

WHOLE = '{"player":"a\\"\\u00e9,}","kills":-1.5e3, "meta" : {"x":[1,{"y":"z,"}],"n":null},"t":true,"u":NaN,"tier":"Gold"}'


def test_every_cut_is_repaired_up_to_its_last_member():
    ends = []
    for i in range(len(WHOLE)):
        try:
            json.loads(WHOLE[:i] + "}")
            ends += [i] if WHOLE[i] == "," else []
        except ValueError:
            pass
    for cut in range(1, len(WHOLE)):
        before = [i for i in ends if i < cut]
        assert completed(WHOLE[:cut]) == (WHOLE[:before[-1]] + "}" if before else None), WHOLE[:cut]


@pytest.mark.parametrize("text", [WHOLE, WHOLE + "}", "", "PING", '["a",1,', '{"a":1,,', '{"a":1,b', '{"a":1,"b":tru,', '{"a":1]', '{"a":1,"\n'])
def test_other_texts_are_not_cut_short(text):
    assert completed(text) is None


def sent(spark, scratch, small, messages):
    rows = [(key and key.encode(), value and value.encode(), "match-stats", 0, at, None, 0) for at, key, value in messages]
    spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset")).write.parquet(
        f"{scratch}/stat_messages.parquet")
    spark.read.parquet(f"{small}/profile_store.parquet").limit(0).write.parquet(f"{scratch}/profile_store.parquet")


def test_repaired_messages_take_their_own_place(spark, scratch, small):
    sent(spark, scratch, small, [
        (1, None, '{"player":"a","kills":1,"deaths":1,"tier":"Iron"}'), (2, None, '{"player":"a","kills":5,"deaths":2,"tier":"Go'),
        (3, None, '{"player":"a","kills":3}'), (4, "b", '{"kills":7,"player":null}'), (5, None, '{"kills":7}'),
        (6, "c", "{}"), (7, None, "PING"), (8, None, None), (9, "d", '{"kills":7,"x":'), (4, "b", '{"kills":7,"player":null}')])
    got = {r["offset"]: tuple(r)[3:] for r in jobs.quarantine_repair(spark, scratch).collect()}
    assert got == {
        2: ("bad_json", "a", '{"player":"a","kills":5,"deaths":2}', ["deaths", "kd_ratio"]),
        4: ("missing_player", "b", '{"kills":7,"player":null}', ["kills"]), 5: ("missing_player", None, None, None),
        6: ("missing_player", "c", "{}", []), 7: ("bad_json", None, None, None), 8: ("null_value", None, None, None),
        9: ("bad_json", "d", '{"kills":7}', ["kills"])}


def test_the_last_of_repeated_members_counts(spark, scratch, small):
    sent(spark, scratch, small, [(1, None, '{"player":"a","x":1,"kills":1,"x":2,"kills":3,"y":null}')])
    row = jobs.decode_dynamic(spark, scratch).first()
    assert row["fields"] == {"player": "a", "kills": "3", "x": "2", "y": None} and row["extra"] == {"x": "2", "y": None}
    assert row.extra is not None and jobs.decode_dynamic(spark, scratch).select(F.size("fields")).first()[0] == 4
