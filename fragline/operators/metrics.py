"""Per-record metrics under the two rule sets.

``guarded`` (the deployed consumer): a metric is computed only when every
input it names is present and non-zero (NaN passes and makes the metric
NaN); denominators below 1 are raised to 1; results are rounded to two
decimals on the exact binary value, ties to even.  A metric whose guard
fails is NULL, and a later merge keeps the earlier value for it.

``zero_safe`` (the streaming job): always computed; a zero denominator is
replaced by 1; NULL propagates; rounded half away from zero on the decimal
text (Spark's ``round``).

Arithmetic is written in the operand order of the rules because the
floating-point result depends on it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragline.functions.rounding import round_exact, round_exact_columns, round_text_half_up

ROUNDS_PER_MATCH = 10
IMPACT_WEIGHTS = (0.4, 0.3, 0.3)   # kills, assists, damage per thousand


def _passes(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def _at_least_one(c: Column) -> Column:
    return F.greatest(c, F.lit(1.0))


def kd_ratio_guarded(kills: Column, deaths: Column) -> Column:
    return F.when(_passes(kills) & _passes(deaths), round_exact(kills / _at_least_one(deaths)))


def headshot_percentage_guarded(headshots: Column, kills: Column) -> Column:
    return F.when(_passes(headshots) & _passes(kills),
                  round_exact((headshots / _at_least_one(kills)) * F.lit(100.0)))


def damage_per_kill_guarded(damage: Column, kills: Column) -> Column:
    return F.when(_passes(damage) & _passes(kills), round_exact(damage / _at_least_one(kills)))


def survival_rate_guarded(deaths: Column, matches: Column,
                          rounds_per_match: int = ROUNDS_PER_MATCH) -> Column:
    total_rounds = _at_least_one(matches * F.lit(float(rounds_per_match)))
    return F.when(_passes(deaths) & _passes(matches),
                  round_exact((F.lit(1.0) - (deaths / total_rounds)) * F.lit(100.0)))


def impact_score_guarded(kills: Column, assists: Column, damage: Column,
                         weights=IMPACT_WEIGHTS) -> Column:
    wk, wa, wd = (F.lit(float(w)) for w in weights)
    score = kills * wk + assists * wa + damage / F.lit(1000.0) * wd
    return F.when(_passes(kills) & _passes(assists) & _passes(damage), round_exact(score))


GUARDED = ("kd_ratio", "headshot_percentage", "damage_per_kill", "survival_rate", "impact_score")


def round_metrics(df: DataFrame, columns=GUARDED) -> DataFrame:
    """Round unrounded guarded metrics to two decimals (exact binary value, ties to even)."""
    return round_exact_columns(df, columns)


def with_guarded_metrics(df: DataFrame, rounds_per_match: int = ROUNDS_PER_MATCH,
                         weights=IMPACT_WEIGHTS, rounded: bool = True) -> DataFrame:
    """Add kd_ratio, headshot_percentage, damage_per_kill, survival_rate, impact_score.

    The unrounded values are projected first and rounded in a second
    projection, so each rounding refers to a column rather than repeating
    the arithmetic it rounds.  With ``rounded=False`` the metrics stay
    unrounded (NULL exactly when the guard fails): a merge can then carry
    them and round once per player with ``round_metrics``, since rounding is
    a function of the value alone.
    """
    c = F.col
    wk, wa, wd = (F.lit(float(w)) for w in weights)
    total_rounds = _at_least_one(c("matches") * F.lit(float(rounds_per_match)))
    raw = {
        "kd_ratio": F.when(_passes(c("kills")) & _passes(c("deaths")),
                           c("kills") / _at_least_one(c("deaths"))),
        "headshot_percentage": F.when(_passes(c("headshots")) & _passes(c("kills")),
                                      (c("headshots") / _at_least_one(c("kills"))) * F.lit(100.0)),
        "damage_per_kill": F.when(_passes(c("damage")) & _passes(c("kills")),
                                  c("damage") / _at_least_one(c("kills"))),
        "survival_rate": F.when(_passes(c("deaths")) & _passes(c("matches")),
                                (F.lit(1.0) - (c("deaths") / total_rounds)) * F.lit(100.0)),
        "impact_score": F.when(_passes(c("kills")) & _passes(c("assists")) & _passes(c("damage")),
                               c("kills") * wk + c("assists") * wa + c("damage") / F.lit(1000.0) * wd),
    }
    if not rounded:
        return df.withColumns(raw)
    return round_exact_columns(df.withColumns(raw), list(raw))


def _nz(c: Column) -> Column:
    return F.when(c == 0, F.lit(1.0)).otherwise(c)


def kd_ratio_zero_safe(kills: Column, deaths: Column) -> Column:
    return round_text_half_up(kills / _nz(deaths))


def damage_per_kill_zero_safe(damage: Column, kills: Column) -> Column:
    return round_text_half_up(damage / _nz(kills))


def headshot_percentage_zero_safe(headshots: Column, kills: Column) -> Column:
    return round_text_half_up((headshots / _nz(kills)) * F.lit(100.0))


def with_zero_safe_metrics(df: DataFrame) -> DataFrame:
    """Add kd_ratio, damage_per_kill, headshot_percentage under the zero-safe rules."""
    c = F.col
    return df.withColumns({
        "kd_ratio": kd_ratio_zero_safe(c("kills"), c("deaths")),
        "damage_per_kill": damage_per_kill_zero_safe(c("damage"), c("kills")),
        "headshot_percentage": headshot_percentage_zero_safe(c("headshots"), c("kills")),
    })
