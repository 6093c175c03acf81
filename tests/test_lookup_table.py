"""Lookups in the clustered profile table: right rows, and little of the table read."""

from collections import Counter

from fragline.operators import analytics
from fragline.plans import jobs
from fragline.sources.lookup_table import read_players, read_tier, write_lookup_table


def scanned(df, metric):
    """A figure of the scan that the last run of ``df`` made."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply(metric).value()


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_lookups_read_little(spark, scratch):
    profiles = spark.range(200_000).selectExpr(
        "concat('player', id) AS player", "array('Bronze', 'Gold', 'Silver', NULL)[int(id % 4)] AS tier", "double(id) AS kills")
    write_lookup_table(profiles, f"{scratch}/table", part_rows=20_000, row_group_bytes=1 << 15)

    one = read_players(spark, f"{scratch}/table", ["player77"], profiles.schema)
    assert [tuple(r) for r in one.collect()] == [("player77", "Gold", 77.0)]
    assert scanned(one, "numFiles") == 1 and scanned(one, "numOutputRows") < 10_000

    gold = read_tier(spark, f"{scratch}/table", "Gold", profiles.schema)
    assert len(gold.collect()) == 50_000
    assert scanned(gold, "numOutputRows") < 100_000


def test_lookups_match_a_full_scan(spark, odd, scratch):
    store = jobs.store(spark, odd)
    write_lookup_table(store, f"{scratch}/table", part_rows=50)
    names = [r["player"] for r in store.where("player IS NOT NULL").limit(20).collect()] + ["nobody", ""]
    columns = ("player", "tier", "kills", "updated_at")
    found = read_players(spark, f"{scratch}/table", names, store.schema)
    assert sorted(found.columns) == sorted(store.columns)
    assert rows_of(found.select(*columns)) == rows_of(analytics.lookup_players(store, names, columns))
    assert rows_of(read_tier(spark, f"{scratch}/table", "Gold", store.schema).select(*columns)) == rows_of(
        analytics.players_in_tier(store, "Gold", columns))
    assert read_players(spark, f"{scratch}/table", [], store.schema).isEmpty()


def test_empty_table(spark, small, scratch):
    store = jobs.store(spark, small)
    write_lookup_table(store.where("false"), f"{scratch}/table")
    assert read_players(spark, f"{scratch}/table", ["nobody"], store.schema).isEmpty()


def test_job(spark, small):
    assert rows_of(jobs.clustered_lookup(spark, small)) == rows_of(jobs.lookup_players(spark, small))
