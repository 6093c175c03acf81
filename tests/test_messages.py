"""Message validity, the cleaning decode and the typed decode on hand-made messages."""

import math

from pyspark.sql import functions as F

from fragline.operators import messages as M
from fragline.operators import records as R
from fragline.schemas import TOPIC_SCHEMA


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "match-stats", 0, i, None, 0)
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.col("offset")))


# One numeric member written every way the senders write it (made-up values),
# with the cleaning decode's and the typed decode's expected results.
FIELD_CASES = [
    ("155", 155.0, 155.0),
    ('"155"', 155.0, None),
    ('" 1,155 "', 1155.0, None),
    ('"\\t1,155\\n"', 1155.0, None),
    ('"1,5"', 15.0, None),
    ('"1e3"', 1000.0, None),
    ('"1.155e3"', 1155.0, None),
    ('"1_000"', 1000.0, None),
    ('"1__000"', 0.0, None),
    ('"1d"', 0.0, None),
    ('"12%"', 0.0, None),
    ('"155pts"', 0.0, None),
    ('"n/a"', 0.0, None),
    ('"N/A"', 0.0, None),
    ('""', 0.0, None),
    ('"nan"', math.nan, None),
    ('"-Infinity"', -math.inf, None),
    ("null", 0.0, None),
    ("[1,2]", 0.0, None),
    ('{"z":1}', 0.0, None),
    ("true", 1.0, None),
    ("false", 0.0, None),
    ("NaN", math.nan, math.nan),
    ("-40", -40.0, -40.0),
    ("155.5", 155.5, 155.5),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a):
        return math.isnan(b)
    return a == b


def test_field_cleaning_and_typed_decode(spark):
    values = ['{"player": "p#1", "kills": %s}' % text for text, _, _ in FIELD_CASES]
    values.append('{"player": "p#1"}')
    decoded = M.with_validity(_messages(spark, values))
    rows = decoded.select("offset", M.clean_member("kills").alias("clean"),
                          M.typed_member("kills").alias("typed")).orderBy("offset").collect()
    for (text, clean, typed), row in zip(FIELD_CASES, rows):
        assert _same(clean, row.clean), (text, row.clean)
        assert _same(typed, row.typed), (text, row.typed)
    assert rows[-1].clean is None and rows[-1].typed is None


def test_validity_reasons(spark):
    # made-up payloads: valid, cut short, not JSON, arrays, control bytes, player problems
    values = ['{"player": "a#1", "kills": 1}', '{"player": "a#1", "kil', "PING",
              "<html><body>502</body></html>", "[1, 2, 3]", "\x00\x01\x02", "{}",
              '{"player": null}', '{"player": 5}', '{"player": ""}', '{"player": " a#1\\t"}',
              '{"a": 1} trailing', None, "  {\"player\": \"b#2\"}  ", "{'player': 'x'}"]
    rows = M.with_validity(_messages(spark, values)).select("offset", "reason", "player") \
        .orderBy("offset").collect()
    reasons = [r.reason for r in rows]
    assert reasons == [None, "bad_json", "bad_json", "bad_json", "bad_json", "bad_json",
                       "missing_player", "missing_player", "missing_player", None, None,
                       "bad_json", "null_value", None, "bad_json"]
    assert rows[10].player == " a#1\t"


def test_member_texts_keep_spelling(spark):
    values = ['{"player": "a#1", "kills": 155.0, "deaths": 7, "note": "x \\u00f1", '
              '"meta": {"value": 0, "b": [1, "x y"]}, "z": NaN, "ts": 1788222859.415168, '
              '"flag": true, "n": null}']
    fields = M.with_validity(_messages(spark, values)).select(M.member_texts().alias("f")) \
        .collect()[0].f
    assert fields == {"player": "a#1", "kills": "155.0", "deaths": "7", "note": "x ñ",
                      "meta": '{"value":0,"b":[1,"x y"]}', "z": "NaN",
                      "ts": "1788222859.415168", "flag": "true", "n": None}


def test_duplicate_deliveries_count_once(spark):
    df = _messages(spark, ['{"player": "a#1"}', "PING"])
    twice = df.unionByName(df)
    assert M.one_per_message(M.rejected_messages(twice)).count() == 1


def test_numbers_of_a_text_are_marked_once(spark):
    """The search for numbers costs more than the parse, so no other expression may repeat it."""
    valid = M.valid_messages(_messages(spark, ['{"player": "a", "x": 1.50}']))
    for texts in (M.member_texts(), M.extra_texts()):
        plan = valid.select(texts.alias("f"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("$2") == 1


def test_unknown_members_are_as_sent_beside_plain_ones(spark):
    values = ['{"player": "a", "map": "m", "x": 1.50}', '{"player": "a", "map": "1.50", "y": true, "z": null}',
              '{"player": "a", "x": NaN, "y": "NaN", "x": "2", "m": {"b": 1e3}}', '{"player": "a", "x": "p", "x": "q"}']
    rows = M.valid_messages(_messages(spark, values)).select("offset", M.extra_texts().alias("f")).orderBy("offset").collect()
    assert [r["f"] for r in rows] == [{"map": "m", "x": "1.50"}, {"map": "1.50", "y": "true", "z": None},
                                      {"x": "2", "y": "NaN", "m": '{"b":1e3}'}, {"x": "q"}]


def test_records_need_one_parse_of_a_message(spark):
    """Counters and unknown members come from the same parse.  The other one is for texts with more brackets."""
    rows = R.judged_records(_messages(spark, ['{"player": "a", "kills": 1, "x": 1.50}']))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2


def test_strings_that_look_like_other_kinds(spark):
    # made-up values
    values = ['{"player": "[a]", "kills": [1], "x": "[1.0"}', '{"player": "{a", "kills" :-0, "x": {"y": [1.10, NaN, "2"]}}',
              '{"player": "true", "kills": "true", "x": "null"}', '{"player": "a\\": 12", "kills": true, "x": ": 12"}',
              '{"player": "a", "x": [1], "x": 2.0}', '{"player": "a", 1: 2}', '{"player": "a", "kills": 01}', '{"player": tru}']
    rows = M.with_validity(_messages(spark, values)).select("offset", "reason", "player", M.clean_member("kills").alias("kills"),
                                                            M.extra_texts().alias("x")).orderBy("offset").collect()
    assert [(r["player"], r["kills"], r["x"]["x"]) for r in rows[:5]] == [
        ("[a]", 0.0, "[1.0"), ("{a", 0.0, '{"y":[1.10,NaN,"2"]}'), ("true", 0.0, "null"), ('a": 12', 1.0, ": 12"), ("a", None, "2.0")]
    assert [r["reason"] for r in rows[5:]] == ["bad_json"] * 3
