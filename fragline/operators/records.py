"""Stat records ready for merging, built from each input shape.

A record has ``player``, an order column ``seq``, the eight counters (NULL
when the input did not set them), ``tier_set``/``tier``,
``timestamp_set``/``timestamp``, the five guarded metrics and an ``extra``
map of unknown members.  ``profiles.merge_profiles`` turns records into
profiles whatever their source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragline.functions.numbers import csv_cell_number
from fragline.operators import messages as M
from fragline.operators.metrics import with_guarded_metrics
from fragline.schemas import COUNTERS, GUARDED_METRICS, MESSAGE_ID

RECORD_COLUMNS = (("player", "seq") + COUNTERS +
                  ("tier_set", "tier", "timestamp_set", "timestamp") + GUARDED_METRICS + ("extra",))


def message_records(messages: DataFrame, keep_identity: bool = False,
                    order: str = None, rounded: bool = True) -> DataFrame:
    """Records of the valid messages: cleaned counters, guarded metrics, unknown members.

    ``seq`` is the message order (broker time, partition, offset), or the
    column ``order`` when given (for messages whose send order is known).
    ``rounded=False`` leaves the metrics unrounded for a merge that rounds
    per player afterwards.
    """
    df = M.valid_messages(messages)
    seq = F.col(order) if order else M.message_order(df)
    df = df.select(*(MESSAGE_ID if keep_identity else ()), *_record_members(seq))
    return with_guarded_metrics(df, rounded=rounded)


def judged_records(messages: DataFrame) -> DataFrame:
    """All messages, decoded once: identity, ``reason``, ``value`` and ``key`` of the rejected
    ones, and the record, with unrounded metrics, of the valid ones (``reason`` is NULL)."""
    df = M.with_validity(messages)
    rejected = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("value", "key")]
    df = df.select(*MESSAGE_ID, "reason", *rejected, *_record_members(M.message_order(df)))
    return with_guarded_metrics(df, rounded=False)


def _record_members(seq: Column) -> list[Column]:
    tier_set, tier = M.tier_member()
    ts_set, ts = M.timestamp_member()
    return [F.col("player"), seq.alias("seq"), *M.clean_counters(),
            tier_set.alias("tier_set"), tier.alias("tier"),
            ts_set.alias("timestamp_set"), ts.alias("timestamp"),
            M.extra_texts().alias("extra")]


def csv_records(rows: DataFrame, rounded: bool = True) -> DataFrame:
    """Records of validated CSV data rows, ordered by export date, file name, line number.

    Every row sets every field: numeric cells become numbers (missing markers NaN),
    tier is kept as written (NULL when empty).
    """
    df = rows.select(
        F.col("player"), export_order(F.col("file_name"), F.col("line_no")).alias("seq"),
        *[csv_cell_number(F.col(c)).alias(c) for c in COUNTERS],
        F.lit(True).alias("tier_set"), F.col("tier"),
        F.lit(False).alias("timestamp_set"), F.lit(None).cast("double").alias("timestamp"),
        F.create_map().cast("map<string,string>").alias("extra"))
    return with_guarded_metrics(df, rounded=rounded)


def export_order(file_name, line_no):
    """Export order (date in the file name, file name, line number) as one BINARY key.

    The date is fixed-width text, the file name is closed by a NUL byte (so a
    name sorts before its extensions, as strings do) and the line number is
    sign-flipped big-endian, so unsigned byte order is the export order.
    """
    from fragline.operators.messages import sortable_long
    export_date = F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.concat(F.rpad(export_date, 10, " ").cast("binary"), file_name.cast("binary"),
                    F.unhex(F.lit("00")), F.unhex(sortable_long(line_no)))


def event_records(events: DataFrame) -> DataFrame:
    """Stand-in stat records derived from the shared ``events`` table.

    One record per events row: k is the integer member ``k`` of ``props``;
    counters are fixed functions of k, ``event_id`` and ``value`` (see the
    README), so the shared table can exercise the metric and merge rules.
    """
    k_text = F.get_json_object(F.col("props"), "$.k")
    k = F.when(k_text.rlike(r"^-?[0-9]+$"), k_text.try_cast("bigint"))
    eid = F.col("event_id")
    uid = F.col("user_id")
    tier_names = ["iron", "bronze", "silver", "gold", "platinum", "diamond"]
    tier = F.lit(None).cast("string")
    for i in reversed(range(len(tier_names))):
        tier = F.when(uid % 7 == i, F.lit(tier_names[i])).otherwise(tier)
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                    "CAST(ts AS TIMESTAMP_NTZ))")
    return events.select(
        eid.alias("seq"),
        F.concat(F.lit("p"), uid.cast("string")).alias("player"),
        tier.alias("tier"),
        ((k + eid) % 13).cast("double").alias("assists"),
        ((eid * 37) % 5000).cast("double").alias("damage_received"),
        F.floor((k % 40) * (eid % 7) / F.lit(8)).cast("double").alias("headshots"),
        (k % 6).cast("double").alias("traded"),
        (k % 40).cast("double").alias("kills"),
        (eid % 5).cast("double").alias("matches"),
        (eid % 23).cast("double").alias("deaths"),
        F.floor(F.col("value") * 100).cast("double").alias("damage"),
        (micros / F.lit(1e6)).alias("timestamp"))
