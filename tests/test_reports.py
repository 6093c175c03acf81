"""Dashboard figures over the stored profiles, checked by brute force in Python."""

import collections
import math
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from fragline.operators import analytics as A
from fragline.plans import jobs


def _nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _mean(vals):
    vals = [v for v in vals if v is not None]
    return float(sum(Fraction(v) for v in vals) / len(vals)) if vals else None


def _store(folder):
    return pq.read_table(f"{folder}/profile_store.parquet").to_pylist()


def test_kpis(spark, odd):
    store = _store(odd)
    kd = [_nn(s["kd_ratio"]) for s in store]
    hs = [_nn(s["headshot_percentage"]) for s in store]
    want = (len(store), _mean(kd), _mean(hs), max(v for v in kd if v is not None),
            sum(1 for v in kd if v is not None and v > 1.0))
    assert tuple(jobs.kpi_summary(spark, odd).collect()[0]) == want


def test_kpis_of_a_table_without_metrics(spark, small):
    row = jobs.raw_csv_kpis(spark, small).collect()[0]
    assert row.total_players == jobs.csv_ingest_validated(spark, small).count()
    assert (row.avg_kd, row.avg_headshot, row.top_kd, row.positive_kd_count) == (0.0, 0.0, 0.0, 0)


def test_kpis_of_an_empty_table(spark):
    df = spark.createDataFrame([], "kd_ratio double, headshot_percentage double")
    row = A.kpi_summary(df).collect()[0]
    assert (row.total_players, row.avg_kd, row.top_kd, row.positive_kd_count) == (0, None, None, 0)


def test_tier_comparison(spark, odd):
    by = collections.defaultdict(list)
    for s in _store(odd):
        if s["tier"] is not None:
            by[s["tier"]].append(s)
    want = {}
    for tier, rows in by.items():
        means = [_mean([_nn(s[m]) for s in rows]) for m in
                 ("kd_ratio", "headshot_percentage", "damage_per_kill")]
        want[tier] = tuple(None if m is None else round(m * 100) / 100 for m in means)
    got = {r.tier: (r.kd_ratio, r.headshot_percentage, r.damage_per_kill)
           for r in jobs.tier_comparison(spark, odd).collect()}
    assert got == want


def _top(store, metric, cols, n):
    def key(s):
        v = _nn(s[metric])
        return (v is None, -(v or 0), s["created_at"], s["player"] is None, s["player"] or "")
    return [tuple(_nn(s[c]) if c == metric else s[c] for c in cols) for s in sorted(store, key=key)[:n]]


def test_leaderboard_fills_with_nulls_and_small_tables(spark):
    df = spark.createDataFrame([("a", float("nan"), None), ("b", 2.0, None), ("c", None, None)],
                               "player string, kd_ratio double, created_at timestamp")
    rows = A.top_by(df, "kd_ratio", ("player", "kd_ratio"), 5, tie_columns=("player",)).collect()
    assert [(r["rank"], r.player, r.kd_ratio) for r in rows] == [(1, "b", 2.0), (2, "a", None), (3, "c", None)]


def test_top_k_plan_has_no_global_sort(spark, small):
    plan = jobs.top_by_kd(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_histogram(spark, odd):
    vals = [s["kd_ratio"] for s in _store(odd) if s["kd_ratio"] is not None and math.isfinite(s["kd_ratio"])]
    lo, hi = min(vals), max(vals)
    counts = collections.Counter(min(math.floor((x - lo) / (hi - lo) * 30), 29) for x in vals)
    got = jobs.kd_histogram(spark, odd).orderBy("bin").collect()
    assert [r.bin for r in got] == list(range(30))
    assert [r.n for r in got] == [counts.get(i, 0) for i in range(30)]
    assert got[0].lo == lo and sum(r.n for r in got) == len(vals)


def test_histogram_of_equal_values_and_of_nothing(spark):
    same = spark.createDataFrame([(2.0,), (2.0,), (float("nan"),)], "kd_ratio double")
    assert [tuple(r) for r in A.kd_histogram(same).collect()] == [(0, 2.0, 2.0, 2)]
    empty = spark.createDataFrame([(None,), (float("nan"),)], "kd_ratio double")
    assert A.kd_histogram(empty).count() == 0


def test_display_text(spark, odd):
    def fmt(x, nd, suffix=""):
        return None if x is None else format(x, f".{nd}f") + suffix
    want = collections.Counter(
        (s["player"], fmt(s["kd_ratio"], 2), fmt(s["headshot_percentage"], 1, "%"),
         fmt(s["damage_per_kill"], 0), fmt(s["impact_score"], 1)) for s in _store(odd))
    got = collections.Counter((r.player, r.kd_text, r.hs_text, r.dpk_text, r.impact_text)
                              for r in jobs.format_metrics(spark, odd).collect())
    assert got == want


def test_lookups_and_duplicates(spark, odd):
    store = _store(odd)
    names = set(jobs.LOOKUP_NAMES)
    assert jobs.lookup_players(spark, odd).count() == sum(1 for s in store if s["player"] in names)
    assert jobs.players_in_tier(spark, odd).count() == sum(1 for s in store if s["tier"] == "Gold")
    counts = collections.Counter(s["player"] for s in store if s["player"] is not None)
    want = {p: n for p, n in counts.items() if n > 1}
    assert {r.player: r.n for r in jobs.duplicate_players(spark, odd).collect()} == want


def test_select_available_drops_missing_columns(spark):
    df = spark.createDataFrame([("a", 1.0)], "player string, kills double")
    assert A.select_available(df).columns == ["player", "kills"]


def test_player_table_in_table_order(spark, odd):
    store = sorted(_store(odd), key=lambda s: (s["created_at"], s["player"] is None, s["player"] or ""))
    got = jobs.player_table(spark, odd).orderBy("position").collect()
    assert [r.player for r in got] == [s["player"] for s in store[:20]]


def test_dashboard_panels(spark, small):
    panels = {r.panel for r in jobs.dashboard_refresh(spark, small).select("panel").distinct().collect()}
    assert panels == {"kpis", "kd_distribution", "accuracy_vs_kd", "damage_vs_kd", "player_table",
                      "leaderboards", "tier_comparison"}


def test_no_python_udfs_in_plans(spark, small):
    for job in (jobs.merge_profiles, jobs.decode_dynamic, jobs.tier_comparison, jobs.csv_profiles):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
