"""Checks of the profile table against the CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragline.operators import profiles as P
from fragline.operators.messages import sortable_long
from fragline.schemas import COUNTERS, GUARDED_METRICS

DAY_MICROS = 86_400_000_000


def merged_by_day(records: DataFrame) -> DataFrame:
    """The ``records`` of messages with those of a player and day (UTC) merged into one.

    A player may send a large part of all messages, but has few days.
    """
    micros = F.conv(F.hex(F.substring("seq", 1, 8)), 16, 10).cast("decimal(20,0)") - F.lit(str(2 ** 63)).cast("decimal(20,0)")
    keyed = records.withColumn("of", F.struct("player", F.floor(micros / DAY_MICROS).alias("day")))
    days = P.fold_members(P.merge_rows(keyed, key_col="of"))
    optional = [c for name in ("tier", "timestamp") for c in (
        F.col(f"{name}_u").isNotNull().alias(f"{name}_set"), F.col(f"{name}_u")["v"].alias(name))]
    return days.select("player.player", F.col("_o").alias("seq"), *COUNTERS, *GUARDED_METRICS, *optional, "extra")


def export_differences(exports: DataFrame, records: DataFrame, store: DataFrame) -> DataFrame:
    """Counters of each player's latest export that differ from the profile of that evening.

    ``exports`` and ``records`` are records of CSV rows and of messages; a profile is the
    stored one with the messages up to the end (UTC) of the export's day merged in.  One row
    per player and counter: ``player, field, export_day, has_profile, exported, stored``.
    NaN equals NaN.  A player without a profile differs in every counter.  An export without
    a date in its name is compared with the stored profile.
    """
    latest = P.merge_updates(exports.where("player IS NOT NULL"))
    day = F.substring(F.col("_o"), 1, 10).cast("string").try_cast("date")
    exported = latest.select("player", day.alias("export_day"), F.struct(*COUNTERS).alias("exported"))
    midnight = (F.unix_date("export_day") + 1).cast("long") * DAY_MICROS
    ends = exported.select("player", F.unhex(sortable_long(midnight)).alias("end"))
    # A message's order starts with its broker time, so bytes compare as times do.
    until_then = merged_by_day(records).join(ends, "player").where("seq < end").drop("end")
    profiles = P.upsert(P.latest_stored(store), P.merge_updates(until_then)).select(
        "player", F.struct(*COUNTERS).alias("stored"))
    both = exported.join(profiles, "player", "left")
    each = F.array(*(F.struct(F.lit(c).alias("field"), F.col("exported")[c].alias("exported"), F.col("stored")[c].alias("stored"))
                     for c in COUNTERS))
    rows = both.select("player", "export_day", F.col("stored").isNotNull().alias("has_profile"), F.inline(each))
    return rows.where("exported IS NULL OR stored IS NULL OR exported <> stored").select(
        "player", "field", "export_day", "has_profile", "exported", "stored")
