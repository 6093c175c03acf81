"""Number and JSON text rendering as column expressions.

``float_text`` prints a double the way Python's ``repr`` does: the shortest
digits that read back as the same double, plain notation from 1e-4 up to
1e16 (always with a fractional digit, so ``10.0``), exponent notation
(``1e+16``, ``1.5e-05``) outside it.  Spark's double-to-string cast already
yields the shortest digits; only the notation differs (Java switches to
exponents below 1e-3 and from 1e7), so the cast is re-laid out here.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(x: Column, f: Callable[[Column], Column]) -> Column:
    """``f(x)``, with ``x`` evaluated once per row however often ``f`` refers to it."""
    return F.get(F.transform(F.array(x), f), 0)


def float_text(x: Column, nan: str = "nan", inf: str = "inf") -> Column:
    """Python ``repr`` of a double; ``nan``/``inf`` name the special values."""
    x = x.cast("double")
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.translate(mant, "-.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    ndig = F.length(digits)
    int_part = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
    frac_part = F.when(ndig > exp + 1, F.substring(digits, exp + 2, 1 << 20)).otherwise(F.lit("0"))
    plain_pos = F.concat(sign, int_part, F.lit("."), frac_part)
    plain_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mant_txt = F.when(ndig > 1, F.concat(F.substring(digits, 1, 1), F.lit("."),
                                         F.substring(digits, 2, 1 << 20))).otherwise(digits)
    exp_txt = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                       F.lpad(F.abs(exp).cast("string"), 2, "0"))
    laid_out = (F.when((exp >= 0) & (exp < 16), plain_pos)
                 .when((exp < 0) & (exp >= -4), plain_neg)
                 .otherwise(F.concat(sign, mant_txt, F.lit("e"), exp_txt)))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(F.isnan(x), F.lit(nan))
             .when(x == float("inf"), F.lit(inf))
             .when(x == float("-inf"), F.lit("-" + inf))
             .when(~s.contains("E"), s)
             .otherwise(laid_out))


def json_number_text(x: Column) -> Column:
    """A double as a JSON number token (bare ``NaN``/``Infinity`` for the special values).

    Spark's shortest round-trip text (``155.0``, ``1.788222859415168E9``) is
    already a valid JSON number that decodes to the same double.
    """
    x = x.cast("double")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(F.isnan(x), F.lit("NaN"))
             .when(x == float("inf"), F.lit("Infinity"))
             .when(x == float("-inf"), F.lit("-Infinity"))
             .otherwise(x.cast("string")))


def json_string(s: Column) -> Column:
    """A string column as a JSON string token (``null`` for NULL)."""
    arr = F.to_json(F.array(s.cast("string")))
    return F.substring(arr, 2, F.length(arr) - 2)


def json_double(x: Column) -> Column:
    """A double column as a JSON token: ``null``, bare ``NaN``/``Infinity``, or a number."""
    return F.coalesce(json_number_text(x), F.lit("null"))


def fixed_decimals(x: Column, ndigits: int) -> Column:
    """``'{:.nf}'.format(x)``: the exact binary value rounded half-even, no grouping."""
    from fragline.functions.rounding import scaled_round_exact
    x = x.cast("double")
    k = scaled_round_exact(x, ndigits)
    raw = F.abs(k).cast("string")
    digits = F.when(F.length(raw) < ndigits + 1, F.lpad(raw, ndigits + 1, "0")).otherwise(raw)
    n = F.length(digits)
    int_part = F.substring(digits, 1, n - ndigits)
    body = int_part if ndigits == 0 else F.concat(int_part, F.lit("."),
                                                  F.substring(digits, n - ndigits + 1, ndigits))
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(F.isnan(x), F.lit("nan"))
             .when(x == float("inf"), F.lit("inf"))
             .when(x == float("-inf"), F.lit("-inf"))
             .when(F.abs(x) >= F.lit(2.0 ** 52), F.format_string(f"%.{ndigits}f", x))
             .otherwise(F.concat(sign, body)))
