"""Rounding rules as Spark column expressions.

Three rules are in use and they disagree on ordinary inputs:

* ``round_exact``: round the exact binary value of a double to ``n`` decimals,
  ties to even.  This is what Python's ``round(x, n)`` and ``'{:.nf}'`` do.
  No Spark built-in does it: ``round``/``bround`` work on the shortest decimal
  text, and ``rint(x * 100) / 100`` rounds the already-rounded product.
* ``round_text_half_up``: Spark's own ``round(x, n)``, half away from zero on
  the shortest decimal text of the double (0.125 -> 0.13, 2.675 -> 2.68).
* ``round_product_half_even``: scale first, then round the product half to
  even (``rint(x * 100) / 100``), as pandas' ``DataFrame.round`` does.

``round_exact`` recovers the rounding error of ``x * 10**n`` with Dekker's
exact product (T. J. Dekker, *A floating-point technique for extending the
available precision*, 1971): with ``p = fl(x * s)`` the error ``e`` satisfies
``x * s = p + e`` exactly.  When ``p`` lies exactly on a half, the sign of
``e`` says on which side of the half the true product lies; otherwise
``rint(p)`` is already the correctly rounded integer.  Everything stays in
whole-stage generated code; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0          # 2**27 + 1, splits a double into two 26-bit halves
_NO_FRACTION = 4503599627370496.0  # 2**52: from here on every double is an integer


def scaled_round_exact(x: Column, ndigits: int = 2) -> Column:
    """The integer ``k`` nearest to the exact value of ``x * 10**ndigits``, ties to even.

    Valid for finite ``|x| < 2**52``; ``round_exact`` and ``fixed_decimals``
    build on it.
    """
    if not 0 <= ndigits <= 7:
        raise ValueError("ndigits must be between 0 and 7")
    scale = float(10 ** ndigits)   # exact, and at most 24 bits wide, so its split is exact
    x = x.cast("double")
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    r = F.rint(p)
    tie = F.abs(p - r) == F.lit(0.5)
    small = (F.when(tie & (err > 0), p + F.lit(0.5))
              .when(tie & (err < 0), p - F.lit(0.5))
              .otherwise(r)).cast("bigint")
    # From 2**52 on, p is an integer and x * scale = p + err exactly: round the
    # sum half to even in 64-bit integers.
    p_long = p.cast("bigint")
    odd = F.pmod(p_long, F.lit(2)) != 0
    step = F.when((F.abs(err) == F.lit(0.5)) & odd, F.signum(err)).otherwise(F.rint(err))
    large = p_long + step.cast("bigint")
    return F.when(F.abs(p) >= F.lit(_NO_FRACTION), large).otherwise(small)


def round_exact(x: Column, ndigits: int = 2) -> Column:
    """Python's ``round(x, ndigits)`` for doubles: half-even on the exact binary value."""
    x = x.cast("double")
    k = scaled_round_exact(x, ndigits)
    scale = 10 ** ndigits
    # DECIMAL division gives the double nearest to k / 10**ndigits
    value = (k.cast("decimal(20,0)") / F.lit(scale).cast("decimal(8,0)")).cast("double")
    small_value = k.cast("double") / F.lit(float(scale))
    passthrough = F.isnan(x) | (F.abs(x) >= F.lit(_NO_FRACTION))
    exact_int = F.abs(k) < F.lit(_NO_FRACTION)
    value = F.when(exact_int, small_value).otherwise(value)
    # keep the sign of a result that rounds to zero, as Python does
    negative = x.cast("string").startswith("-")
    value = F.when((value == 0) & negative, F.lit(-0.0)).otherwise(value)
    return F.when(passthrough, x).otherwise(value)


def round_text_half_up(x: Column, ndigits: int = 2) -> Column:
    """Spark's ``round``: half away from zero on the shortest decimal text."""
    return F.round(x.cast("double"), ndigits)


def round_product_half_even(x: Column, ndigits: int = 2) -> Column:
    """Scale, round the product half to even, scale back (pandas ``round``)."""
    scale = float(10 ** ndigits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def round_exact_columns(df, columns, ndigits: int = 2):
    """``round_exact`` applied to whole columns of ``df``, in small projections.

    The same arithmetic as ``round_exact``, staged over four projections
    (product, error, integer, value) so that each generated method stays
    small even when many columns are rounded at once.  The stages are
    written as SQL expressions: one parse per stage instead of dozens of
    Column calls per column.
    """
    scale = float(10 ** ndigits)
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    s, big, splitter = f"{scale!r}D", f"{_NO_FRACTION!r}D", f"{_SPLITTER!r}D"

    def q(name):
        return "`" + name.replace("`", "``") + "`"

    def x(c):
        return f"CAST({q(c)} AS DOUBLE)"

    df = df.withColumns({f"_rp_{c}": F.expr(f"{x(c)} * {s}") for c in cols}
                        | {f"_rc_{c}": F.expr(f"{x(c)} * {splitter}") for c in cols})
    df = df.withColumns({
        f"_re_{c}": F.expr(f"((_rc_{c} - (_rc_{c} - {x(c)})) * {s} - _rp_{c}) "
                           f"+ ({x(c)} - (_rc_{c} - (_rc_{c} - {x(c)}))) * {s}")
        for c in cols})
    df = df.withColumns({
        f"_rk_{c}": F.expr(
            f"CASE WHEN abs(_rp_{c}) >= {big} THEN "
            f"try_cast(_rp_{c} AS BIGINT) + try_cast(CASE WHEN abs(_re_{c}) = 0.5D "
            f"AND pmod(try_cast(_rp_{c} AS BIGINT), 2) != 0 THEN signum(_re_{c}) "
            f"ELSE rint(_re_{c}) END AS BIGINT) "
            f"ELSE try_cast(CASE WHEN abs(_rp_{c} - rint(_rp_{c})) = 0.5D AND _re_{c} > 0 "
            f"THEN _rp_{c} + 0.5D WHEN abs(_rp_{c} - rint(_rp_{c})) = 0.5D AND _re_{c} < 0 "
            f"THEN _rp_{c} - 0.5D ELSE rint(_rp_{c}) END AS BIGINT) END")
        for c in cols})
    df = df.withColumns({
        c: F.expr(
            f"CASE WHEN isnan({x(c)}) OR abs({x(c)}) >= {big} THEN {x(c)} "
            f"ELSE (CASE WHEN v_{c} = 0 THEN {x(c)} * 0.0D ELSE v_{c} END) END"
            .replace(f"v_{c}", f"(CASE WHEN abs(_rk_{c}) < {big} THEN CAST(_rk_{c} AS DOUBLE) / {s} "
                               f"ELSE CAST(CAST(_rk_{c} AS DECIMAL(20,0)) / {int(scale)}BD AS DOUBLE) END)"))
        for c in cols})
    return df.drop(*[f"_r{t}_{c}" for c in cols for t in ("p", "c", "e", "k")])
