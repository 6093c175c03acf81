"""Merging records into one current profile per player.

The deployed upsert sets the fields a message carries and leaves the rest,
so "last write wins" holds per *field*, not per row: a counter comes from
the latest record where it is present, a metric from the latest record
whose guard passed, ``tier``/``timestamp`` from the latest record that has
the member (an explicit null included), and each unknown member from the
latest record having it.

Every field is a ``max_by(value, order)`` with rows that do not set the
field given a NULL order, so the merge is one grouped aggregate with
map-side partial aggregation: a player with a third of all rows is reduced
inside each map task before the shuffle.  ``max_by`` is insensitive to
input order, partitioning and repeated rows, which is what makes the
streaming form and replays safe without de-duplication state.

The unknown members are merged as rows keyed ``(player, name)`` in the same
aggregate (the profile row itself has ``name`` NULL), then folded into a map
per player; a profile therefore needs two shuffles on the player key and no
join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragline.operators.metrics import round_metrics
from fragline.schemas import COUNTERS, GUARDED_METRICS

KEY = "_member"
XVAL = "_member_value"
MERGED_FIELDS = COUNTERS + GUARDED_METRICS


def _latest(value: Column, is_set: Column, order: Column) -> Column:
    return F.max_by(value, F.when(is_set, order))


def merge_rows(records: DataFrame, order: str = "seq", key_col: str = "player",
               extra: str = "extra") -> DataFrame:
    """Per-field latest values as rows keyed (player, member).

    ``records`` carries ``player``, the order column, the eight counters and
    five metrics (NULL = not set), ``tier_set``/``tier``,
    ``timestamp_set``/``timestamp`` and an ``extra`` map.  The result has
    one row per player with ``_member`` NULL holding the profile fields
    (``tier_u``/``timestamp_u`` are structs, NULL when never set) and one row
    per (player, unknown member) holding its latest text.  This is the
    aggregate that the streaming job keeps as state.
    """
    o = F.col(order)
    member_rows = F.transform(
        F.map_entries(F.col(extra)),
        lambda e: F.struct(e["key"].alias(KEY), e["value"].alias(XVAL)))
    profile_row = F.array(F.struct(F.lit(None).cast("string").alias(KEY),
                                   F.lit(None).cast("string").alias(XVAL)))
    # one input row fans out to its profile row and one row per unknown member, in one pass
    rows = records.select(
        F.col(key_col).alias("player"), o.alias("_o"),
        *[F.col(c).cast("double").alias(c) for c in MERGED_FIELDS],
        F.col("tier_set"), F.col("tier"), F.col("timestamp_set"), F.col("timestamp"),
        F.inline(F.concat(profile_row, F.coalesce(member_rows, F.array().cast(
            "array<struct<%s:string,%s:string>>" % (KEY, XVAL))))))
    # one max_by per field, written as SQL: one parse each instead of a dozen Column calls
    def latest(value: str, is_set: str) -> Column:
        return F.expr(f"max_by({value}, CASE WHEN {is_set} THEN _o END)")

    aggs = [latest(f"`{c}`", f"{KEY} IS NULL AND `{c}` IS NOT NULL").alias(c) for c in MERGED_FIELDS]
    aggs += [
        latest("named_struct('v', tier)", f"{KEY} IS NULL AND tier_set").alias("tier_u"),
        latest("named_struct('v', `timestamp`)", f"{KEY} IS NULL AND timestamp_set").alias("timestamp_u"),
        latest(XVAL, f"{KEY} IS NOT NULL").alias(XVAL),
        F.max(F.col("_o")).alias("_o"),
    ]
    return rows.groupBy("player", KEY).agg(*aggs)


def fold_members(rows: DataFrame) -> DataFrame:
    """Fold (player, member) rows into one update row per player with an ``extra`` map."""
    is_profile = F.col(KEY).isNull()
    profile_fields = F.struct(*[F.col(c) for c in MERGED_FIELDS], F.col("tier_u"),
                              F.col("timestamp_u"), F.col("_o"))
    folded = rows.groupBy("player").agg(
        F.max_by(profile_fields, F.when(is_profile, F.lit(1))).alias("_p"),
        F.map_from_entries(F.collect_list(
            F.when(~is_profile, F.struct(F.col(KEY).alias("k"), F.col(XVAL).alias("v"))))
        ).alias("extra"))
    return folded.select("player", "_p.*", "extra")


def merge_updates(records: DataFrame, order: str = "seq", round_after: bool = False) -> DataFrame:
    """Per-player field updates: counters/metrics NULL and ``tier_u``/``timestamp_u`` NULL
    when no record set them; ``extra`` holds the members the records set.

    ``round_after`` rounds the merged metrics, for records built with
    unrounded metrics (the cheaper form: one rounding per player, not per record).
    """
    updates = fold_members(merge_rows(records, order))
    return round_metrics(updates) if round_after else updates


def finish(updates: DataFrame) -> DataFrame:
    """Plain profile columns from field updates."""
    return updates.select(
        "player", *COUNTERS,
        F.col("tier_u.v").alias("tier"), F.col("timestamp_u.v").alias("timestamp"),
        *GUARDED_METRICS, F.coalesce(F.col("extra"), F.create_map()).cast("map<string,string>")
        .alias("extra"))


def merge_profiles(records: DataFrame, order: str = "seq", round_after: bool = False) -> DataFrame:
    """One current profile per player, merged field by field."""
    return finish(merge_updates(records, order, round_after))


def latest_stored(store: DataFrame) -> DataFrame:
    """The stored document per player with the latest ``updated_at`` (NULL player kept)."""
    cols = [c for c in store.columns]
    doc = F.struct(*[F.col(c) for c in cols])
    latest = store.groupBy("player").agg(
        F.max_by(doc, F.struct(F.col("updated_at"), F.col("created_at"))).alias("_d"))
    return latest.select("_d.*")


def apply_updates(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply field updates on top of the latest stored document per player."""
    return upsert(latest_stored(store), updates)


def upsert(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply field updates to profiles, both with one row per player.

    A field that no update sets keeps its stored value, NaN included; the
    ``extra`` maps merge name by name with update values winning.  Players
    only in the store are unchanged; players only in the updates are new.
    """
    s = profiles.alias("s")
    u = updates.alias("u")
    joined = s.join(u, F.col("s.player") == F.col("u.player"), "full_outer")
    stored_extra = F.coalesce(F.col("s.extra"), F.create_map().cast("map<string,string>"))
    new_extra = F.coalesce(F.col("u.extra"), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(stored_extra, lambda k, v: ~F.map_contains_key(new_extra, k))
    out = [F.coalesce(F.col("u.player"), F.col("s.player")).alias("player")]
    out += [F.coalesce(F.col(f"u.{c}"), F.col(f"s.{c}")).alias(c) for c in COUNTERS]
    out += [F.when(F.col("u.tier_u").isNotNull(), F.col("u.tier_u.v"))
             .otherwise(F.col("s.tier")).alias("tier"),
            F.when(F.col("u.timestamp_u").isNotNull(), F.col("u.timestamp_u.v"))
             .otherwise(F.col("s.timestamp")).alias("timestamp")]
    out += [F.coalesce(F.col(f"u.{c}"), F.col(f"s.{c}")).alias(c) for c in GUARDED_METRICS]
    out += [F.when(F.col("u.player").isNull(), F.col("s.extra"))
             .otherwise(F.map_concat(kept, new_extra)).alias("extra")]
    return joined.select(*out)


def latest_rows(records: DataFrame, columns, order: str = "seq") -> DataFrame:
    """The latest record per player, whole (NULLs included); NULL players form one group."""
    row = F.struct(*[F.col(c) for c in columns if c != "player"])
    return (records.groupBy("player").agg(F.max_by(row, F.col(order)).alias("_r"))
            .select("player", "_r.*"))
