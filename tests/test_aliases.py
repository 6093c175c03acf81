"""Profiles of players whose names come in several spellings, against the plain model."""

import unicodedata
from pyspark.sql import functions as F

from fragline.plans import jobs
from fragline.schemas import TOPIC_SCHEMA


def plain_key(name):
    for hidden in "\u200b\u200c\u200d\u2060\ufeff":
        name = name.replace(hidden, "")
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold()).strip()


def comparable(row):
    return tuple(("NaN" if v != v else tuple(sorted(v.items(), key=repr)) if isinstance(v, dict) else v) for v in row)


def test_each_field_comes_from_any_spelling(spark, scratch, small):
    # Made up: one player under four spellings, and a sharp s that only full case folding finds.
    sent = ['{"player":"Straße#1","kills":4,"note":"a"}', '{"player":" STRASSE#1\\t","deaths":2,"map":"x"}',
            '{"player":"stra\\u200bsse#1","note":null}', '{"player":"\\uff33trasse#1","kills":"8"}', '{"player":"other"}']
    rows = [(None, v.encode(), "match-stats", 0, i, None, 0) for i, v in enumerate(sent)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset")).write.parquet(
        f"{scratch}/stat_messages.parquet")
    spark.read.parquet(f"{small}/profile_store.parquet").limit(0).write.parquet(f"{scratch}/profile_store.parquet")
    got = {r["player"]: r for r in jobs.player_alias_merge(spark, scratch).collect()}
    one = got["Ｓtrasse#1"]
    assert set(got) == {"other", "Ｓtrasse#1"} and (one["kills"], one["deaths"]) == (8.0, 2.0)
    assert one["extra"] == {"note": None, "map": "x"}


def test_without_spellings_it_is_the_profile_table(spark, scratch, small):
    messages = spark.read.parquet(f"{small}/stat_messages.parquet")
    stored = spark.read.parquet(f"{small}/profile_store.parquet")
    taken = {}
    for r in jobs.current_profiles(spark, small).collect():
        if r["player"] is not None:
            taken.setdefault(plain_key(r["player"]), []).append(r["player"])
    alone = [names[0] for names in taken.values() if len(names) == 1]
    by_name = F.get_json_object(F.col("value").cast("string"), "$.player").isin(alone)
    messages.where(by_name).write.parquet(f"{scratch}/stat_messages.parquet")
    stored.where(F.col("player").isin(alone)).write.parquet(f"{scratch}/profile_store.parquet")
    merged, plain = jobs.player_alias_merge(spark, scratch), jobs.current_profiles(spark, scratch)
    assert sorted(map(comparable, merged.collect()), key=repr) == sorted(map(comparable, plain.collect()), key=repr)
