"""Rounding and number text against Python's own behaviour."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fragline.functions.aggregates import exact_mean
from fragline.functions.rounding import round_exact, round_product_half_even, round_text_half_up
from fragline.functions.text import fixed_decimals, float_text, json_number_text


def _values():
    rnd = random.Random(11)
    vals = [k / d for k in range(0, 401, 7) for d in range(1, 201, 3)]
    vals += [rnd.uniform(-1e6, 1e6) for _ in range(3000)]
    vals += [rnd.random() * 10 ** rnd.randint(-6, 18) for _ in range(2000)]
    vals += [0.125, 2.675, 1.005, -2.5, 0.5, 1.5, -0.0, 0.0, 1e16, 2.0 ** 52 + 1, 5e-324, 1e-5,
             123456789.125, float("inf"), float("-inf")]
    return vals


def _collect(spark, expr_fn, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b) if a == 0 else a == b


def test_round_exact_is_python_round(spark):
    vals = _values()
    for nd in (0, 1, 2):
        got = _collect(spark, lambda c: round_exact(c, nd), vals)
        bad = [(v, g) for v, g in zip(vals, got) if not _same(round(v, nd), g)]
        assert not bad, bad[:5]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9),
                min_size=1, max_size=50))
def test_round_exact_property(spark, xs):
    got = _collect(spark, round_exact, xs)
    assert all(_same(round(x, 2), g) for x, g in zip(xs, got))


def test_round_rules_disagree_where_expected(spark):
    # exact tie 1/8 and the near tie 107/40 from the two rule sets
    vals = [1 / 8, 107 / 40]
    assert _collect(spark, round_exact, vals) == [0.12, 2.67]
    assert _collect(spark, round_text_half_up, vals) == [0.13, 2.68]
    assert _collect(spark, round_product_half_even, [0.125, 2.675]) == [
        round(0.125 * 100) / 100, round(2.675 * 100) / 100]


def test_round_text_half_up_matches_decimal_text(spark):
    vals = [v for v in _values() if math.isfinite(v) and abs(v) < 1e15]
    got = _collect(spark, round_text_half_up, vals)
    want = [float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in vals]
    assert all(w == g for w, g in zip(want, got))


def test_float_text_is_python_repr(spark):
    vals = _values() + [float("nan")]
    got = _collect(spark, float_text, vals)
    bad = [(v, repr(v), g) for v, g in zip(vals, got)
           if abs(v) < 1e16 and v != 5e-324 and repr(v) != g]
    assert not bad, bad[:5]


def test_json_number_text_reads_back(spark):
    vals = _values() + [float("nan")]
    got = _collect(spark, json_number_text, vals)
    for v, g in zip(vals, got):
        if math.isnan(v):
            assert g == "NaN"
        elif math.isinf(v):
            assert g in ("Infinity", "-Infinity")
        else:
            assert float(g) == v


def test_fixed_decimals_is_python_format(spark):
    vals = _values() + [float("nan")]
    for nd in (0, 1, 2):
        got = _collect(spark, lambda c: fixed_decimals(c, nd), vals)
        bad = [(v, format(v, f".{nd}f"), g) for v, g in zip(vals, got)
               if math.isfinite(v) and abs(v) < 1e15 and format(v, f".{nd}f") != g]
        assert not bad, bad[:5]
    assert _collect(spark, lambda c: fixed_decimals(c, 2), [float("nan")]) == ["nan"]


def test_exact_mean_ignores_order_and_partitioning(spark):
    from fractions import Fraction
    rnd = random.Random(5)
    vals = [round(rnd.uniform(0, 50), 2) for _ in range(2001)] + [float("nan")]
    want = float(sum(Fraction(v) for v in vals if not math.isnan(v)) / 2001)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for parts in (1, 3, 8):
        got = df.repartition(parts).agg(exact_mean(F.col("x"))).collect()[0][0]
        assert got == want
    assert spark.createDataFrame([(None,)], "x double").agg(exact_mean(F.col("x"))).collect()[0][0] is None


def test_staged_column_rounding_is_python_round(spark):
    from fragline.functions.rounding import round_exact_columns
    vals = _values() + [float("nan")]
    df = spark.createDataFrame([(float(v), float(v)) for v in vals], "a double, b double")
    for nd in (0, 2):
        got = [tuple(r) for r in round_exact_columns(df, ["a", "b"], nd).collect()]
        bad = [(v, g) for v, g in zip(vals, got) if not (_same(round(v, nd), g[0]) and _same(round(v, nd), g[1]))]
        assert not bad, bad[:5]
