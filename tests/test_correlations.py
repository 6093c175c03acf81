"""Metric correlations against Python's own, over the stored profiles and made-up rows."""

import math
from itertools import combinations
from statistics import correlation

import pytest

from fragline.operators.analytics import metric_correlations
from fragline.schemas import GUARDED_METRICS


def test_stored_metrics(spark, small):
    df = spark.read.parquet(f"{small}/profile_store.parquet")
    rows = df.select(*GUARDED_METRICS).collect()
    found = {(r["metric_a"], r["metric_b"]): r for r in metric_correlations(df).collect()}
    assert list(found) == list(combinations(GUARDED_METRICS, 2))
    for (a, b), r in found.items():
        pairs = [(x[a], x[b]) for x in rows if all(x[c] is not None and math.isfinite(x[c]) for c in (a, b))]
        assert r["n"] == len(pairs) and r["correlation"] == pytest.approx(correlation(*zip(*pairs)), abs=1e-9)


def test_pairs_without_a_correlation(spark):
    rows = [(1.0, 5.0, math.inf), (2.0, 5.0, 1.0), (None, 6.0, math.nan)]
    found = metric_correlations(spark.createDataFrame(rows, "a double, b double, c double"), ("a", "b", "c")).collect()
    assert [(r["n"], r["correlation"]) for r in found] == [(2, None), (1, None), (1, None)]
