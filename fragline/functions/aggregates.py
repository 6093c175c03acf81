"""Aggregate expressions with exact arithmetic.

``exact_mean`` returns the double nearest to the exact mean of a group of
doubles, independent of partitioning and summation order.  A floating-point
``avg`` is not: the order in which partial sums meet decides the last bits,
and a later "round to two decimals" can flip on them.

Each value below 2**24 is split into two integers, ``x = hi * 2**-26 + lo * 2**-62``
(exact from 2**-10 on; below that the error stays under one unit in the 62nd binary
place), and the integers are summed as DECIMAL, which is exact.  Larger values, far beyond
any stat metric, and infinities are summed as doubles beside them.  All sums are partial
aggregates, so the mean costs no more shuffle than ``avg``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HI_SCALE = float(2 ** 26)
_LO_SCALE = float(2 ** 36)
_HI_TO_LO = 2 ** 36
_TOTAL_SCALE = float(2 ** 62)
_SMALL = float(2 ** 24)


def exact_mean(x: Column, times: Column = None) -> Column:
    """Double nearest the exact mean of the values that are neither NULL nor NaN (NULL when none).

    With ``times``, a whole number, each value counts so often.
    """
    x = nan_to_null(x)
    small = F.abs(x) < F.lit(_SMALL)
    scaled = F.when(small, x) * F.lit(_HI_SCALE)
    hi = F.rint(scaled)
    lo = F.rint((scaled - hi) * F.lit(_LO_SCALE))
    if times is None:
        total, n = _joined(F.sum(hi.cast("decimal(38,0)")), F.sum(lo.cast("decimal(38,0)"))), F.count(x)
    else:
        # Both parts have fewer than 16 digits, and counts fewer than 19.
        total = _joined(*(F.sum(part.cast("decimal(16,0)") * times.cast("decimal(19,0)")) for part in (hi, lo)))
        n, x = F.sum(F.when(x.isNotNull(), times)), x * times
    mean = (total / n.cast("decimal(20,0)")).cast("double") / F.lit(_TOTAL_SCALE)
    large = F.sum(F.when(~small, x)) / n
    return F.when(n > 0, F.when(large.isNull(), mean).otherwise(large + F.coalesce(mean, F.lit(0.0))))


def _joined(hi: Column, lo: Column) -> Column:
    return hi.cast("decimal(38,0)") * F.lit(_HI_TO_LO).cast("decimal(38,0)") + lo.cast("decimal(38,0)")


def nan_to_null(x: Column) -> Column:
    """NULL in place of NaN, so that ``avg``/``max``/comparisons skip it."""
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))
