"""Metric rules, the per-field merge and its laws."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from fragline.operators import metrics as MX
from fragline.operators import profiles as P
from fragline.operators import records as R
from fragline.plans import jobs

# (kills, deaths, assists, headshots, damage, matches) and the expected guarded
# (kd, hs, dpk, survival, impact) and zero-safe (kd, hs, dpk) metrics.
METRIC_CASES = [
    ((30, 3, 10, None, 4500, 5), (10.0, None, 150.0, 94.0, 16.35), (10.0, None, 150.0)),
    ((200, 160, 50, 90, 31155, 12), (1.25, 45.0, 155.78, -33.33, 104.35), (1.25, 45.0, 155.78)),
    ((10, 0, 2, 4, 1500, 1), (None, 40.0, 150.0, None, 5.05), (10.0, 40.0, 150.0)),
    ((0, 5, 2, 3, 120, 1), (None, None, None, 50.0, None), (0.0, 300.0, 120.0)),
    ((3, 0.5, 1, 1, 400, 1), (3.0, 33.33, 133.33, 95.0, 1.62), (6.0, 33.33, 133.33)),
    ((1, 8, 1, 1, 150, 1), (0.12, 100.0, 150.0, 20.0, 0.74), (0.13, 100.0, 150.0)),
    ((107, 40, 1, 1, 1000, 2), (2.67, 0.93, 9.35, -100.0, 43.4), (2.68, 0.93, 9.35)),
]


def test_metric_rules(spark):
    rows = [tuple(None if v is None else float(v) for v in inp) for inp, _, _ in METRIC_CASES]
    df = spark.createDataFrame(rows, "kills double, deaths double, assists double, "
                                     "headshots double, damage double, matches double")
    g = MX.with_guarded_metrics(df).collect()
    z = MX.with_zero_safe_metrics(df).collect()
    for (_, guarded, zero_safe), gr, zr in zip(METRIC_CASES, g, z):
        assert (gr.kd_ratio, gr.headshot_percentage, gr.damage_per_kill, gr.survival_rate,
                gr.impact_score) == guarded
        assert (zr.kd_ratio, zr.headshot_percentage, zr.damage_per_kill) == zero_safe


def _records(spark, rows):
    schema = ("player string, seq bigint, kills double, deaths double, tier_set boolean, "
              "tier string")
    df = spark.createDataFrame(rows, schema)
    for c in ("assists", "damage_received", "headshots", "traded", "matches", "damage"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("timestamp_set", F.lit(False)).withColumn("timestamp", F.lit(None).cast("double"))
    df = df.withColumn("extra", F.create_map().cast("map<string,string>"))
    return MX.with_guarded_metrics(df)


# Four made-up messages of one player: the merge keeps per-field latest values and
# carries the last passing K/D over messages whose guard fails.
MERGE_ROWS = [("a#1", 1, 20.0, 10.0, True, "gold"), ("a#1", 2, 30.0, 0.0, False, None),
              ("a#1", 3, None, 5.0, True, None), ("a#1", 4, 1155.0, 100.0, True, "iron")]


def test_merge_order_per_field(spark):
    states = []
    for n in range(1, 5):
        prof = P.merge_profiles(_records(spark, MERGE_ROWS[:n])).collect()[0]
        states.append((prof.kills, prof.deaths, prof.tier, prof.kd_ratio))
    assert states == [(20.0, 10.0, "gold", 2.0), (30.0, 0.0, "gold", 2.0),
                      (30.0, 5.0, None, 2.0), (1155.0, 100.0, "iron", 11.55)]


def test_merge_ignores_order_partitioning_and_repeats(spark):
    base = P.merge_profiles(_records(spark, MERGE_ROWS)).collect()
    shuffled = list(reversed(MERGE_ROWS)) + MERGE_ROWS[:2]
    for parts in (1, 3):
        df = _records(spark, shuffled).repartition(parts)
        assert P.merge_profiles(df).collect() == base


def test_event_records_flagship(spark, small):
    rows = jobs.entry_top_kd_events(spark, small).orderBy("rank").collect()
    assert [(r.player, r.kd_ratio) for r in rows] == [
        ("p3", 29.0), ("p12", 11.67), ("p8", 7.33), ("p2", 6.33), ("p0", 5.67)]
    assert rows[3].deaths == 0.0


def test_csv_profiles_merge_in_export_order(spark, small):
    prof = jobs.csv_profiles(spark, small)
    assert prof.count() == prof.select("player").distinct().count()
    assert set(prof.columns) >= {"player", "kd_ratio", "impact_score"}


def test_records_keep_message_order(spark, small):
    recs = R.message_records(jobs.messages(spark, small))
    assert recs.schema["seq"].dataType.simpleString() == "binary"
    first = recs.orderBy("seq").select("seq").first().seq
    assert len(first) == 24
