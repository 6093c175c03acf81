"""Monthly standings, tier histories, percentile trends, outliers and the dashboard's file, recomputed row by row."""

import csv
import datetime as dt
import math
import os
from collections import defaultdict
from statistics import median
import pytest
from pyspark.sql import functions as F

from fragline.operators import analytics as A
from fragline.operators import history as H
from fragline.plans import jobs
from fragline.sources import csv_exports

RANKED = ("kd_ratio", "headshot_percentage", "impact_score")


def tier_of(value):
    return (value.strip().lower() or None) if isinstance(value, str) else None


def test_summaries_of_many_values_stay_within_the_error(spark):
    days = spark.range(0, 90_000, 1, 6).selectExpr("date_add(DATE'2026-09-01', cast(id % 3 AS int)) AS day", "'gold' AS tier", "'kd_ratio' AS metric",
                                                   "cast((id * 7919) % 90000 AS double) AS value")
    summaries = days.groupBy("day", "tier", "metric").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(H.SUMMARY_SIZE)).alias("sketch"))
    row = H.percentile_trend(summaries).orderBy(F.desc("day")).first()
    assert row["n"] == 90_000 and all(abs(row[f"p{p}"] / 90_000 - p / 100) < 0.01 for p in H.PERCENTILES)


def test_outliers_of_each_tier(spark, odd):
    profiles = jobs.current_profiles(spark, odd).collect()
    want = {}
    for metric in H.TREND_METRICS:
        tiers = defaultdict(list)
        for r in profiles:
            if tier_of(r["tier"]) and r[metric] is not None and math.isfinite(r[metric]):
                tiers[tier_of(r["tier"])].append((r["player"], r[metric]))
        for tier, rows in tiers.items():
            middle = median(v for _, v in rows)
            spread = median(abs(v - middle) for _, v in rows)
            for player, v in rows if spread else ():
                if abs(score := 0.6745 * (v - middle) / spread) > 3.5:
                    want[player, metric] = (tier, v, middle, score)
    got = {(r["player"], r["metric"]): (r["tier"], r["value"], r["tier_median"], r["score"])
           for r in A.metric_outliers(jobs.current_profiles(spark, odd)).collect()}
    assert set(got) == set(want) and len(want) > 3
    assert all(got[k][0] == v[0] and got[k][1:] == pytest.approx(v[1:], rel=1e-12) for k, v in want.items())


def test_the_dashboard_file_is_plain_csv(spark, scratch):
    # Made-up names with everything that CSV readers stumble over.
    names = ["plain", "a,b", 'say "hi"', '"', "two\nlines", "return\rhere", " blanks ", "\ttab", "back\\slash", '\\"', "#x", "'", "é", None, "", "NaN", "a\r\nb"]
    values = [1.5, math.nan, None, 1e-7, 12345678.9, -0.0, math.inf, 0.1, 1e22]
    columns = [c.split() for c in csv_exports.DASHBOARD_SCHEMA.split(", ")]
    rows = [tuple(name if c == "player" else names[-k % len(names)] if c == "tier" else values[(k + i) % len(values)]
                  for i, (c, _) in enumerate(columns)) for k, name in enumerate(names)]
    path = f"{scratch}/profiles.csv"
    csv_exports.write_snapshot(spark.createDataFrame(rows, csv_exports.DASHBOARD_SCHEMA), path)
    want = sorted(repr(tuple(None if v == "" or v != v else v for v in row)) for row in rows)
    assert sorted(repr(tuple(r)) for r in csv_exports.read_written(spark, path).collect()) == want
    with open(path, encoding="utf-8", newline="") as file:
        header, *read = csv.reader(file)
    assert os.path.isfile(path) and header == [c for c, _ in columns]
    assert sorted(repr(tuple(None if v == "" else float(v) if kind == "double" else v for v, (_, kind) in zip(r, columns))) for r in read) == want
