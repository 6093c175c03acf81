"""Dashboard figures over a profile table.

Every function takes any DataFrame shaped like a profile table (the stored
one, a freshly merged one, or a CSV snapshot) and returns a DataFrame.
NaN is treated as missing before aggregating or comparing: in Spark
``NaN > 1`` is true and one NaN turns ``avg``/``max`` into NaN.  Optional
columns are checked against ``df.columns``; a figure whose column is
missing takes its zero default, as the dashboard shows it.

Leaderboards are top-k reports: ``orderBy(...).limit(k)`` plans as a
per-partition top-k merged in one task (``TakeOrderedAndProject``), never a
global sort, and the rank is numbered over those k rows only.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragline.functions.aggregates import exact_mean, nan_to_null
from fragline.functions.rounding import round_product_half_even
from fragline.functions.text import fixed_decimals
from fragline.operators import metrics as MX
from fragline.schemas import GUARDED_METRICS

DISPLAY_COLUMNS = ("player", "kd_ratio", "headshot_percentage", "damage_per_kill",
                   "impact_score", "tier", "kills", "deaths")


def select_available(df: DataFrame, wanted=DISPLAY_COLUMNS) -> DataFrame:
    """The wanted columns that the table has, in the wanted order."""
    return df.select(*[c for c in wanted if c in df.columns])


def positive_kd(df: DataFrame, columns=("player", "kd_ratio", "kills", "deaths", "tier",
                                        "created_at")) -> DataFrame:
    """Rows whose K/D ratio is above 1.0, strictly (NULL and NaN never qualify)."""
    return df.where(nan_to_null(F.col("kd_ratio")) > 1.0).select(*[c for c in columns if c in df.columns])


def kpi_summary(df: DataFrame) -> DataFrame:
    """The headline KPIs of a profile table in one row, in one pass."""
    return df.agg(*kpi_columns(df.columns))


def kpi_columns(available) -> list[Column]:
    """Aggregates: total rows, mean and top K/D, mean headshot %, and rows with K/D above one.

    Means are the exact means of the non-NaN values (not rounded).  A KPI whose column is
    not ``available`` is 0.
    """
    has_kd = "kd_ratio" in available
    has_hs = "headshot_percentage" in available
    kd = nan_to_null(F.col("kd_ratio")) if has_kd else None
    hs = nan_to_null(F.col("headshot_percentage")) if has_hs else None
    return [
        F.count(F.lit(1)).alias("total_players"),
        (exact_mean(kd) if has_kd else F.lit(0.0)).alias("avg_kd"),
        (exact_mean(hs) if has_hs else F.lit(0.0)).alias("avg_headshot"),
        (F.max(kd) if has_kd else F.lit(0.0)).alias("top_kd"),
        (F.count_if(kd > 1.0) if has_kd else F.lit(0)).cast("bigint").alias("positive_kd_count")]


def kd_histogram(df: DataFrame, bins: int = 30, column: str = "kd_ratio") -> DataFrame:
    """Equal-width distribution of the finite values of ``column``: bin, lo, hi, n.

    ``bins`` bins from the minimum to the maximum; the maximum falls in the
    last bin; every bin is listed, empty ones with n = 0; one bin when all
    values are equal; no rows when there is no finite value.  The minimum and
    maximum are one scalar aggregate, so the data is read twice and never
    joined.
    """
    x = F.col(column).cast("double")
    finite = df.select(x.alias("x")).where(~F.isnan("x") & (F.abs("x") != float("inf")))
    stats = finite.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    idx = F.when(hi > lo, F.least(F.floor((F.col("x") - lo) / (hi - lo) * F.lit(float(bins))),
                                  F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = finite.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / F.lit(float(bins))
    all_bins = (df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
                .where((F.col("bin") < nbins) & lo.isNotNull()))
    edges_lo = F.when(hi > lo, lo + F.col("bin") * width).otherwise(lo)
    edges_hi = F.when(hi > lo, lo + (F.col("bin") + 1) * width).otherwise(lo)
    return (all_bins.join(counts, "bin", "left")
            .select("bin", edges_lo.alias("lo"), edges_hi.alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def tier_comparison(df: DataFrame,
                    metrics=("kd_ratio", "headshot_percentage", "damage_per_kill")) -> DataFrame:
    """Per tier (exact string, NULL tiers dropped): exact mean of each metric over its
    non-NaN values, then scaled by 100, rounded half to even and scaled back."""
    return (df.where(F.col("tier").isNotNull())
            .groupBy("tier")
            .agg(*[round_product_half_even(exact_mean(nan_to_null(F.col(m)))).alias(m)
                   for m in metrics if m in df.columns]))


def _tie_order(df: DataFrame, tie_columns) -> list:
    return [F.asc_nulls_last(c) if c == "player" else F.asc(c) for c in tie_columns if c in df.columns]


def top_by(df: DataFrame, metric: str, columns, n: int = 5,
           tie_columns=("created_at", "player"), descending_tie=()) -> DataFrame:
    """The ``n`` rows with the largest ``metric`` (NaN as NULL, NULLs last and only as
    filler), ties in ``tie_columns`` order, numbered 1..n as ``rank``."""
    value = nan_to_null(F.col(metric))
    order = [F.desc_nulls_last("_v")]
    for c in tie_columns:
        if c not in df.columns:
            continue
        if c in descending_tie:
            order.append(F.desc_nulls_last(c))
        elif c == "player":
            order.append(F.asc_nulls_last(c))
        else:
            order.append(F.asc(c))
    top = df.withColumn("_v", value).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[F.col("_v").alias(metric) if c == metric else F.col(c)
                                   for c in columns])


def top_by_kd(df: DataFrame, n: int = 5) -> DataFrame:
    return top_by(df, "kd_ratio", ("player", "kd_ratio", "kills", "deaths"), n)


def top_by_headshot(df: DataFrame, n: int = 5) -> DataFrame:
    return top_by(df, "headshot_percentage", ("player", "headshot_percentage", "kills", "headshots"), n)


def top_by_impact(df: DataFrame, n: int = 5) -> DataFrame:
    return top_by(df, "impact_score", ("player", "impact_score", "kills", "assists"), n)


def top_by_kills(df: DataFrame, n: int = 10) -> DataFrame:
    return top_by(df, "kills", ("player", "kills", "deaths", "tier"), n)


def most_recent(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the latest sender timestamp, ties by later ``updated_at``."""
    return top_by(df, "timestamp", ("player", "timestamp", "updated_at"), n,
                  tie_columns=("updated_at", "player"), descending_tie=("updated_at",))


def leaderboards(df: DataFrame, n: int = 5) -> DataFrame:
    """The three leaderboards as rows: board, rank, player, value (ties by player).

    One pass over the profile table: each row becomes one (board, value) row per
    board, ranked within its board.  ``row_number() <= n`` per board plans as a
    group limit applied in every map task before the shuffle, so only n rows
    per board and task move, however large the table.
    """
    boards = F.array(*[F.struct(F.lit(b).alias("board"), nan_to_null(F.col(m)).alias("value"))
                       for b, m in (("kd", "kd_ratio"), ("headshot", "headshot_percentage"),
                                    ("impact", "impact_score"))])
    values = df.select("player", F.inline(boards))
    order = Window.partitionBy("board").orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("player"))
    ranked = values.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("board", F.col("rank").cast("int"), "player", "value")


def player_table(df: DataFrame, n: int = 20, order_columns=("created_at", "player")) -> DataFrame:
    """The first ``n`` rows in table order with the display columns, numbered ``position``."""
    order = _tie_order(df, order_columns)
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *[c for c in DISPLAY_COLUMNS if c in df.columns])


def scatter_points(df: DataFrame, x: str, y: str = "kd_ratio") -> DataFrame:
    """One point per row: player, x, y, and tier/kills for colour and size when present."""
    return select_available(df, ("player", x, y, "tier", "kills"))


def format_metrics(df: DataFrame, keys=("player", "created_at")) -> DataFrame:
    """Display text: K/D to 2 decimals, headshot % to 1 with '%', damage per kill whole,
    impact to 1, each rounded on the exact binary value, ties to even."""
    hs = fixed_decimals(F.col("headshot_percentage"), 1)
    return df.select(
        *[c for c in keys if c in df.columns],
        fixed_decimals(F.col("kd_ratio"), 2).alias("kd_text"),
        F.when(hs.isNotNull(), F.concat(hs, F.lit("%"))).alias("hs_text"),
        fixed_decimals(F.col("damage_per_kill"), 0).alias("dpk_text"),
        fixed_decimals(F.col("impact_score"), 1).alias("impact_text"))


def lookup_players(df: DataFrame, names, columns=("player", "tier", "kills", "deaths",
                                                  "kd_ratio", "updated_at")) -> DataFrame:
    """Rows whose player equals one of ``names`` exactly."""
    return df.where(F.col("player").isin(list(names))).select(*columns)


def players_in_tier(df: DataFrame, tier: str, columns=("player", "tier", "kills", "deaths",
                                                        "kd_ratio", "created_at")) -> DataFrame:
    """Rows whose tier equals ``tier`` exactly (case and spaces matter)."""
    return df.where(F.col("tier") == F.lit(tier)).select(*columns)


def duplicate_players(df: DataFrame) -> DataFrame:
    """Players stored in more than one row: player, n."""
    return (df.where(F.col("player").isNotNull()).groupBy("player")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def stale_metrics(df: DataFrame, keys=("player", "created_at")) -> DataFrame:
    """Stored metrics that differ from the guarded metric recomputed from the row's counters.

    Differ: exactly one is NULL, or both are non-NULL and unequal (NaN equals NaN).
    """
    fresh = MX.with_guarded_metrics(df.select(*keys, *[F.col(c).alias(c) for c in
                                                      ("kills", "deaths", "assists", "headshots",
                                                       "damage", "matches")],
                                              *[F.col(m).alias(f"_stored_{m}") for m in
                                                ("kd_ratio", "headshot_percentage",
                                                 "damage_per_kill", "survival_rate",
                                                 "impact_score")]))
    metrics = ("kd_ratio", "headshot_percentage", "damage_per_kill", "survival_rate", "impact_score")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_stored_{m}").alias("stored"),
                               F.col(m).alias("recomputed")) for m in metrics])
    rows = fresh.select(*keys, F.inline(pairs))
    return rows.where(~F.col("stored").eqNullSafe(F.col("recomputed")))


def dashboard(df: DataFrame) -> dict:
    """Every dashboard panel over one profile table, as named DataFrames."""
    return {
        "kpis": kpi_summary(df),
        "kd_distribution": kd_histogram(df),
        "accuracy_vs_kd": scatter_points(df, "headshot_percentage"),
        "damage_vs_kd": scatter_points(df, "damage_per_kill"),
        "player_table": player_table(df),
        "leaderboards": leaderboards(df),
        "tier_comparison": tier_comparison(df),
    }


def col_or_null(df: DataFrame, name: str, dtype: str = "double") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def metric_correlations(df: DataFrame, metrics=GUARDED_METRICS) -> DataFrame:
    """Pearson correlation of each pair of metrics: metric_a, metric_b, n, correlation.

    A row counts for a pair when both values are finite.  The correlation is NULL with
    fewer than two such rows, or when one of the metrics has a single value in them.
    """
    def pair(a: str, b: str):
        both = F.abs(nan_to_null(F.col(a))) + F.abs(nan_to_null(F.col(b))) < F.lit(float("inf"))
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        # ``corr`` divides by zero, and so fails, where a metric does not vary.
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.count(x).alias("n"),
                        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))

    pairs = F.array(*(pair(a, b) for a, b in combinations(metrics, 2)))
    return df.agg(pairs.alias("pairs")).select(F.inline("pairs"))


RANKED_METRICS = {"kd_ratio": "kd_rank", "headshot_percentage": "headshot_rank", "impact_score": "impact_rank"}


def tier_name(tier: Column = None) -> Column:
    """A tier in lower case without surrounding white space; NULL where nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(F.col("tier") if tier is None else tier, r"(?U)^\s+|\s+$", "")), F.lit(""))


def with_ranks(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with their rank within ``group`` by each of the ranked metrics, largest first.

    Equal values share a rank; NULL and NaN have none.  Ranks are counted over the distinct
    values of a group.  The metrics have two decimals, so these stay few where a group holds a
    third of all rows.
    """
    out = rows
    for metric, rank in RANKED_METRICS.items():
        values = rows.select(F.col(group).alias("of"), nan_to_null(F.col(metric)).alias("value")).where("value IS NOT NULL")
        down = Window.partitionBy("of").orderBy(F.desc("value"))
        ranks = values.groupBy("of", "value").agg(F.count("*").alias("n")).select(
            "of", "value", (F.sum("n").over(down) - F.col("n") + 1).alias(rank))
        out = out.join(ranks, (F.col(group) == F.col("of")) & (F.col(metric) == F.col("value")), "left").drop("of", "value")
    return out


def tier_standings(df: DataFrame) -> DataFrame:
    """Each player's rank within their tier by K/D, headshot percentage and impact.

    Tiers are compared by ``tier_name``; players without one are left out.
    """
    rows = df.select("player", tier_name().alias("tier"), *RANKED_METRICS).where("tier IS NOT NULL")
    out = with_ranks(rows.join(rows.groupBy("tier").agg(F.count("*").alias("tier_players")), "tier"), "tier")
    return out.select("player", "tier", "tier_players", *[c for pair in RANKED_METRICS.items() for c in pair])


#: Scales the median of absolute differences to the standard deviation of a normal distribution.
NORMAL_SHARE = 0.6745


def metric_outliers(df: DataFrame, metrics=("kd_ratio", "headshot_percentage", "damage_per_kill"), limit: float = 3.5) -> DataFrame:
    """Values far outside their tier: player, tier, metric, value, tier_median, score.

    The score is the distance from the tier's median in units of the median distance, scaled.
    Both medians are exact.  They are counted over distinct values, of which there are few, so
    a tier with a third of all players is no burden.  Tiers whose median distance is 0 have no
    outliers, and NaN and infinite values do not count.
    """
    values = F.array(*(F.struct(F.lit(m).alias("metric"), nan_to_null(F.col(m)).alias("value")) for m in metrics))
    rows = df.select("player", tier_name().alias("tier"), F.inline(values)).where("tier IS NOT NULL").where(
        F.abs("value") < float("inf"))
    distance = F.abs(F.col("value") - F.col("tier_median"))
    middle = rows.groupBy("tier", "metric").agg(F.median("value").alias("tier_median"))
    apart = rows.join(middle, ["tier", "metric"])
    spread = apart.groupBy("tier", "metric").agg(F.median(distance).alias("spread")).where("spread > 0")
    scored = apart.join(spread, ["tier", "metric"]).withColumn(
        "score", F.lit(NORMAL_SHARE) * (F.col("value") - F.col("tier_median")) / F.col("spread"))
    return scored.where(F.abs("score") > limit).select("player", "tier", "metric", "value", "tier_median", "score")
