"""How profiles and their figures developed from day to day.

A day is the UTC date of a message's broker time.  Each player is first reduced to one row
per day with messages, so the windows that follow hold a row per day of one player, however
many messages the player sent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragline.operators import messages as M
from fragline.operators.analytics import RANKED_METRICS, kpi_columns, tier_name, with_ranks
from fragline.operators.metrics import round_metrics, with_guarded_metrics
from fragline.operators.profiles import latest_stored
from fragline.schemas import COUNTERS

DAY_MICROS = 86_400_000_000
KPI_METRICS = ("kd_ratio", "headshot_percentage")
#: The day of the stored profiles: before all messages.
BEFORE = date(1900, 1, 1)


def dated(messages: DataFrame) -> DataFrame:
    """``messages`` with ``place``: the day, and the message order within all days."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / DAY_MICROS).cast("int"))
    return messages.withColumn("place", F.struct(day.alias("day"), M.message_order(messages).alias("order")))


def latest_of_day(rows: DataFrame, place: str, columns) -> DataFrame:
    """``(player, day, *columns)``: each column's last value of the day that is not NULL."""
    day = F.col(place)["day"].alias("day")
    return rows.groupBy("player", day).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(place))).alias(c) for c in columns])


def metric_changes(records: DataFrame) -> DataFrame:
    """``(player, day, kd_ratio, headshot_percentage)`` as the messages of a day leave them.

    ``records`` come from ``dated`` messages, ordered by ``place``, with unrounded metrics.
    """
    return round_metrics(latest_of_day(records, "seq", KPI_METRICS), KPI_METRICS)


def kpi_history(changes: DataFrame, store: DataFrame) -> DataFrame:
    """The headline KPIs over the profile table as it stood at the end of each day.

    One row for every day from the first to the last of ``changes``, days without messages
    included; no rows without changes.  Each state of a profile counts on all days until the
    next one, and is added up where it is read: only one row per day and task is shuffled.
    """
    start = latest_stored(store).select("player", F.lit(BEFORE).alias("day"), *KPI_METRICS)
    by_day = Window.partitionBy("player").orderBy("day")
    states = start.union(changes.select(*start.columns)).select(
        "day", F.lead("day").over(by_day).alias("next"),
        *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in KPI_METRICS])
    span = changes.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    since = F.greatest("day", span.select("first").scalar())
    until = F.coalesce(F.date_sub("next", 1), span.select("last").scalar())
    days = F.when(since <= until, F.sequence(since, until))
    return states.select(F.explode(days).alias("day"), *KPI_METRICS).groupBy("day").agg(*kpi_columns(KPI_METRICS))


def known_counter(name: str) -> Column:
    """A counter of a message if it is a finite number, or text that reads as one; else NULL."""
    value = M.clean_member(name)
    is_number = M.audit_kind(name).isin("number", "numeric_text")
    return F.when(is_number & finite(value), value)


def finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def match_history(messages: DataFrame, store: DataFrame) -> DataFrame:
    """What each player added to each counter per day: ``(player, day, *counters, *gains)``.

    A message that repeats all counters of an earlier one is a resend and does not count.  A
    counter is its last known value by the end of the day; its gain is the difference from
    the last one known before that day, on from the stored profile, or NULL without one.
    """
    valid = M.valid_messages(dated(messages)).select("player", "place", *[known_counter(c).alias(c) for c in COUNTERS])
    sent = valid.groupBy("player", *COUNTERS).agg(F.min("place").alias("place"))
    start = latest_stored(store).where("player IS NOT NULL").select(
        "player", F.lit(BEFORE).alias("day"), *[F.when(finite(F.col(c)), F.col(c)).alias(c) for c in COUNTERS])
    by_day = Window.partitionBy("player").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    totals = start.union(latest_of_day(sent, "place", COUNTERS)).select(
        "player", "day", *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in COUNTERS],
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in COUNTERS])
    gains = [(F.col(c) - F.col(f"{c}_before")).alias(f"{c}_gained") for c in COUNTERS]
    return totals.where(F.col("day") > BEFORE).select("player", "day", *COUNTERS, *gains)


def monthly_metrics(history: DataFrame) -> DataFrame:
    """``(player, month, matches_gained, *metrics)``: the metrics of what a player did in a month.

    ``history`` has the rows of ``match_history``.  A gain that is unknown, zero or negative
    leaves a metric out.
    """
    gains = history.groupBy("player", F.trunc("day", "month").alias("month")).agg(
        *[F.sum(f"{c}_gained").alias(c) for c in COUNTERS]).withColumn("matches_gained", F.col("matches"))
    rows = with_guarded_metrics(gains.withColumns({c: F.when(F.col(c) > 0, F.col(c)) for c in COUNTERS}))
    return rows.select("player", "month", "matches_gained", *RANKED_METRICS)


def monthly_standings(metrics: DataFrame) -> DataFrame:
    """The rows of ``monthly_metrics`` with each metric's rank among all players of the month."""
    return with_ranks(metrics, "month").select(
        "player", "month", "matches_gained", *[c for pair in RANKED_METRICS.items() for c in pair])


def tier_history(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Every stretch of time that a player spent in one tier: since, until, and the tier before.

    The stored tier comes first, with no beginning.  Messages without a tier do not count, nor
    do resends, as in ``match_history``.  A player's messages are first reduced to the changes
    within each day, so what is compared across days stays short.
    """
    valid = M.valid_messages(dated(messages))
    sent = valid.select("player", "place", F.struct(tier_name(M.tier_member()[1]).alias("tier"), F.col("timestamp").alias("since")).alias("stretch"),
                        *[known_counter(c).alias(c) for c in COUNTERS])
    first = sent.groupBy("player", *COUNTERS).agg(F.min_by("stretch", "place").alias("stretch"), F.min("place").alias("place"))
    rows = first.select("player", "place", "stretch.*").where("tier IS NOT NULL")
    start = latest_stored(store).where("player IS NOT NULL").select(
        "player", F.struct(F.lit(BEFORE).alias("day"), F.lit(b"").alias("order")).alias("place"), tier_name().alias("tier"),
        F.lit(None).cast("timestamp").alias("since")).where("tier IS NOT NULL")
    before = F.lag("tier")
    changes = rows.withColumn("before", before.over(Window.partitionBy("player", "place.day").orderBy("place"))).where(
        "before IS NULL OR before <> tier").drop("before").union(start)
    in_order = Window.partitionBy("player").orderBy("place")
    stretches = changes.withColumn("previous_tier", before.over(in_order)).where("previous_tier IS NULL OR previous_tier <> tier")
    return stretches.select("player", F.row_number().over(in_order).alias("stretch"), "tier", "previous_tier", "since",
                            F.lead("since").over(in_order).alias("until"))


#: Size of a day's summary; its error in rank is below 0.6 %.
SUMMARY_SIZE = 800
TREND_METRICS = ("kd_ratio", "headshot_percentage", "damage_per_kill")
PERCENTILES = (10, 25, 50, 75, 90)


def daily_summaries(records: DataFrame) -> DataFrame:
    """``(day, tier, metric, n, sketch)``: how the players' values of a day spread within each tier.

    ``records`` come from ``dated`` messages, ordered by ``place``, with unrounded metrics.  A
    player counts once a day, with the last finite value and the tier of that message.
    """
    place = F.col("seq")
    last = records.groupBy("player", place["day"].alias("day")).agg(*[
        F.max_by(F.struct(F.col(m).alias("value"), F.col("tier")), F.when(finite(F.col(m)), place)).alias(f"_{m}") for m in TREND_METRICS])
    values = round_metrics(last.withColumns({m: F.col(f"_{m}")["value"] for m in TREND_METRICS}), TREND_METRICS)
    readings = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), tier_name(F.col(f"_{m}")["tier"]).alias("tier"))
                         for m in TREND_METRICS])
    return values.select("day", F.inline(readings)).where("value IS NOT NULL AND tier IS NOT NULL").groupBy("day", "tier", "metric").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("sketch"))


def percentile_trend(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Percentiles of each day and the ``days - 1`` before it, from stored summaries alone."""
    last = summaries.agg(F.max("day").alias("last")).select("last").scalar()
    counted = F.sequence("day", F.least(F.date_add("day", days - 1), last))
    spans = summaries.withColumn("day", F.explode(counted)).groupBy("day", "tier", "metric").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SUMMARY_SIZE)).alias("sketch"))
    return spans.select("day", "tier", "metric", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])
