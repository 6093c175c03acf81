"""The dashboard's figures, kept current while messages stream in.

Each micro-batch changes some profiles.  Their former values are taken away and the new ones
added, so a batch reads the profiles that it changed, not the table:

* KPIs and tier means come from counts per tier, metric and value.  Metrics have two decimals,
  so many profiles share a value, and the largest one left is known when the top falls.
* Leaderboards come from a reserve: all players down to a floor.  Players who fall below it
  drop out.  The reserve is filled again from the whole table only when it runs short.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragline.functions.aggregates import exact_mean, nan_to_null
from fragline.functions.rounding import round_product_half_even
from fragline.operators import versions as V
from fragline.streaming.profile_table import ProfileTable
from fragline.streaming.sinks import BatchTable

TIER_METRICS = ("kd_ratio", "headshot_percentage", "damage_per_kill")
BOARDS = {"kd": "kd_ratio", "headshot": "headshot_percentage", "impact": "impact_score"}
#: Places on a leaderboard, and players per board in a reserve that was just filled.
PLACES, RESERVE = 5, 500
COUNT_KEY = ("metric", "tier", "value")
#: The floor is the last player whom the reserve is sure to hold; without one it holds all.
RESERVE_SCHEMA = "board string, player string, value double, has_floor boolean, floor_player string, floor_value double"


def value_counts(profiles: DataFrame, sign: int) -> DataFrame:
    """``(metric, tier, value, n)``: each value of each profile, ``sign`` times."""
    values = F.array(*(F.struct(F.lit(m).alias("metric"), nan_to_null(F.col(m)).alias("value")) for m in TIER_METRICS))
    return profiles.select("tier", F.inline(values)).select(*COUNT_KEY, F.lit(sign).cast("long").alias("n"))


def added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEY).agg(F.sum("n").alias("n")).where("n <> 0")


def place(player: Column = None, value: Column = None) -> Column:
    """What players are ordered by: the larger value first, then the name, and NULL last."""
    player, value = F.col("player") if player is None else player, F.col("value") if value is None else value
    return F.struct(value.isNull().alias("no_value"), (-value).alias("value"), player.isNull().alias("no_name"), player.alias("name"))


def board_values(profiles: DataFrame) -> DataFrame:
    """``(board, player, value)``: each profile's value on every board."""
    values = F.array(*(F.struct(F.lit(b).alias("board"), nan_to_null(F.col(m)).alias("value")) for b, m in BOARDS.items()))
    return profiles.select("player", F.inline(values)).select("board", "player", "value")


def first_of_board(entries: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of every board; each task sends on no more."""
    rank = F.row_number().over(Window.partitionBy("board").orderBy(place()))
    return entries.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")


def figures(counts: DataFrame, leaders: DataFrame) -> DataFrame:
    """The dashboard: ``(panel, item, player, value)``."""
    kd, is_kd = F.when(F.col("metric") == "kd_ratio", F.col("value")), F.col("metric") == "kd_ratio"
    n, headshot = F.col("n"), F.when(F.col("metric") == "headshot_percentage", F.col("value"))
    kpis = {"total_players": F.sum(F.when(is_kd, n)), "avg_kd": exact_mean(kd, n), "avg_headshot": exact_mean(headshot, n),
            "top_kd": F.max(kd), "positive_kd_count": F.sum(F.when(kd > 1.0, n))}
    # Counts start at zero, means and the maximum of nothing are NULL.
    whole = ("total_players", "positive_kd_count")
    kpis = counts.agg(F.array(*(F.struct(F.lit(item).alias("item"), (F.coalesce(value, F.lit(0)) if item in whole else value)
                                         .cast("double").alias("value")) for item, value in kpis.items())).alias("kpis"))
    nobody = F.lit(None).cast("string").alias("player")
    tiers = counts.where("tier IS NOT NULL").groupBy("metric", "tier").agg(exact_mean(F.col("value"), n).alias("mean"))
    ranked = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("board").orderBy(place()))).where(F.col("rank") <= PLACES)
    return kpis.select(F.inline("kpis")).select(F.lit("kpi").alias("panel"), "item", nobody, "value").unionByName(
        tiers.select(F.concat(F.lit("tier_"), "metric").alias("panel"), F.col("tier").alias("item"), nobody,
                     round_product_half_even(F.col("mean")).alias("value"))).unionByName(
        ranked.select(F.col("board").alias("panel"), F.col("rank").cast("string").alias("item"), "player", "value"))


class LiveDashboard:
    """The dashboard table at ``path``; pass ``update`` to the profile stream."""

    def __init__(self, path: str):
        self.counts, self.reserve, self.panels = (BatchTable(f"{path}/{part}") for part in ("counts", "reserve", "panels"))

    def update(self, table: ProfileTable, spark: SparkSession, batch_id: int) -> None:
        """Bring the dashboard from the batch before ``batch_id`` to this one."""
        if batch_id - 1 not in self.panels.batches(spark):
            return self.rebuild(table, spark, batch_id)
        players = table.changes.read_batches(spark, [batch_id]).select("player").distinct()
        before, after = (V.profiles(table.read_changes(spark, last, players)) for last in (batch_id - 1, batch_id))
        counts = _of_batch(self.counts, spark, batch_id - 1)
        self.counts.write(added_up(counts.union(value_counts(before, -1)).union(value_counts(after, 1))), batch_id)
        rows = self._moved(spark, batch_id, players, after)
        self.reserve.write(spark.createDataFrame(rows or filled(table, spark, batch_id), RESERVE_SCHEMA), batch_id)
        self._show(spark, batch_id)

    def rebuild(self, table: ProfileTable, spark: SparkSession, batch_id: int) -> None:
        """Start from the whole table: at first, and after changes that came by no micro-batch."""
        self.counts.write(added_up(value_counts(V.profiles(table.read_changes(spark, batch_id)), 1)), batch_id)
        self.reserve.write(spark.createDataFrame(filled(table, spark, batch_id), RESERVE_SCHEMA), batch_id)
        self._show(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """``(panel, item, player, value)`` as of the last batch."""
        return _of_batch(self.panels, spark, self.panels.batches(spark)[-1])

    def _moved(self, spark: SparkSession, batch_id: int, players: DataFrame, after: DataFrame) -> list[tuple] | None:
        """The reserve with the changed ``players`` where they belong now; None if it runs short."""
        reserve = _of_batch(self.reserve, spark, batch_id - 1)
        floors = {r["board"]: r for r in reserve.dropDuplicates(["board"]).collect()}
        # Nobody below the floor may enter, since others whom the reserve does not hold may be better.
        above = F.lit(False)
        for board in BOARDS:
            floor = floors.get(board)
            above = above | (F.col("board") == board) & (F.lit(True) if floor is None or not floor["has_floor"] else (
                place() <= place(F.lit(floor["floor_player"]), F.lit(floor["floor_value"]).cast("double"))))
        entries = reserve.join(players, "player", "left_anti").select("board", "player", "value").union(
            board_values(after).where(above))
        rows = []
        for board, some in _by_board(first_of_board(entries, 2 * RESERVE)).items():
            floor = floors.get(board)
            if len(some) == 2 * RESERVE:
                rows += with_floor(some[:RESERVE], some[RESERVE - 1])
            elif floor is None or not floor["has_floor"]:
                rows += with_floor(some, None)
            elif len(some) < PLACES:
                return None
            else:
                rows += with_floor(some, (board, floor["floor_player"], floor["floor_value"]))
        return rows if len({r[0] for r in rows}) == len(floors) else None

    def _show(self, spark: SparkSession, batch_id: int) -> None:
        self.panels.write(figures(_of_batch(self.counts, spark, batch_id), _of_batch(self.reserve, spark, batch_id)), batch_id)


def filled(table: ProfileTable, spark: SparkSession, batch_id: int) -> list[tuple]:
    """A new reserve from the whole table."""
    boards = _by_board(first_of_board(board_values(V.profiles(table.read_changes(spark, batch_id))), RESERVE))
    return [row for some in boards.values() for row in with_floor(some, some[-1] if len(some) == RESERVE else None)]


def with_floor(rows: list[tuple], floor: tuple | None) -> list[tuple]:
    return [(*row, floor is not None, *(floor[1:] if floor else (None, None))) for row in rows]


def _by_board(entries: DataFrame) -> dict[str, list[tuple]]:
    """The few rows of ``entries`` on the driver, in the order of their places."""
    found: dict[str, list[tuple]] = {}
    for row in entries.orderBy("board", place()).collect():
        found.setdefault(row["board"], []).append(tuple(row))
    return found


def _of_batch(table: BatchTable, spark: SparkSession, batch_id: int) -> DataFrame:
    return table.read_batches(spark, [batch_id]).drop("batch_id")
