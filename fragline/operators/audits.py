"""Data-quality audits over the stats messages.

Each audit counts per-message facts.  A message delivered twice is counted
once: the facts are first projected narrow (identity plus a few short
columns), de-duplicated on the message identity, and only then aggregated,
so the de-duplication shuffle carries no message bodies.  Aggregations are
partial (map-side) before their shuffle, so a hot player or field costs no
more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragline.operators import messages as M
from fragline.functions.rounding import round_exact_columns
from fragline.operators.metrics import kd_ratio_zero_safe
from fragline.schemas import COUNTERS, MESSAGE_ID


def _unpivot(df: DataFrame, ids, columns, name: str, value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
    return df.select(*ids, F.inline(pairs))


def rejected_reason_counts(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason, every reason listed (0 when none)."""
    reasons = M.one_per_message(M.rejected_messages(messages).select(*MESSAGE_ID, "reason"))
    counts = reasons.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in M.REASONS])
    return _unpivot(counts, [], M.REASONS, "reason", "n").select(
        "reason", F.col("n").cast("bigint"))


def typed_vs_dynamic_losses(messages: DataFrame) -> DataFrame:
    """Per numeric field: messages where it is present, where the typed decode gives NULL,
    and where the cleaning decode nevertheless kept a value other than 0.0 and NaN."""
    valid = M.valid_messages(messages)
    facts = valid.select(
        *MESSAGE_ID,
        *[(M.member_kind(c) != "absent").alias(f"{c}__present") for c in COUNTERS],
        *[M.typed_member(c).isNull().alias(f"{c}__typed_null") for c in COUNTERS],
        *[M.clean_member(c).alias(f"{c}__clean") for c in COUNTERS])
    facts = M.one_per_message(facts)
    aggs = []
    for c in COUNTERS:
        present = F.col(f"{c}__present")
        typed_null = present & F.col(f"{c}__typed_null")
        clean = F.col(f"{c}__clean")
        lost = typed_null & (clean != 0.0) & ~F.isnan(clean)
        aggs += [F.count_if(present).alias(f"{c}__n_present"),
                 F.count_if(typed_null).alias(f"{c}__n_typed_null"),
                 F.count_if(lost).alias(f"{c}__n_value_lost")]
    totals = facts.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("field"),
                              F.col(f"{c}__n_present").cast("bigint").alias("n_present"),
                              F.col(f"{c}__n_typed_null").cast("bigint").alias("n_typed_null"),
                              F.col(f"{c}__n_value_lost").cast("bigint").alias("n_value_lost"))
                     for c in COUNTERS])
    return totals.select(F.inline(rows))


def cleaning_audit(messages: DataFrame) -> DataFrame:
    """Per numeric field and arrival kind, the number of valid messages (n > 0 only)."""
    valid = M.valid_messages(messages)
    facts = M.one_per_message(valid.select(*MESSAGE_ID, *[M.audit_kind(c).alias(c) for c in COUNTERS]))
    kinds = _unpivot(facts, [], COUNTERS, "field", "kind")
    return kinds.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"))


def extra_field_counts(messages: DataFrame) -> DataFrame:
    """Unknown member names: in how many valid messages and for how many players each occurs."""
    valid = M.valid_messages(messages)
    names = valid.select(*MESSAGE_ID, "player",
                         F.explode(F.map_keys(M.extra_texts())).alias("field"))
    names = names.dropDuplicates(list(MESSAGE_ID) + ["field"])
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("n_messages"),
                                      F.count_distinct("player").alias("n_players"))


def guarded_vs_zero_safe_kd(messages: DataFrame) -> DataFrame:
    """Valid messages whose guarded K/D (cleaned values) and zero-safe K/D (typed values) differ."""
    valid = M.valid_messages(messages)
    inputs = valid.select(
        *MESSAGE_ID, "player",
        M.clean_member("kills").alias("_ck"), M.clean_member("deaths").alias("_cd"),
        M.typed_member("kills").alias("_tk"), M.typed_member("deaths").alias("_td"))
    raw = inputs.withColumn("kd_guarded", F.when(
        F.col("_ck").isNotNull() & (F.col("_ck") != 0) & F.col("_cd").isNotNull() & (F.col("_cd") != 0),
        F.col("_ck") / F.greatest(F.col("_cd"), F.lit(1.0))))
    both = round_exact_columns(raw, ["kd_guarded"]).select(
        *MESSAGE_ID, "player", "kd_guarded",
        kd_ratio_zero_safe(F.col("_tk"), F.col("_td")).alias("kd_zero_safe"))
    # de-duplicate first: a filter above the aggregate is not pushed down into
    # the rounding projections, whose expressions it would otherwise inline
    return M.one_per_message(both).where(~F.col("kd_guarded").eqNullSafe(F.col("kd_zero_safe")))


def late_messages(messages: DataFrame, lag_seconds: float = 60.0) -> DataFrame:
    """Per player and broker day: valid messages, those whose sender timestamp lags the
    broker time by more than ``lag_seconds``, and the largest lag in seconds.

    Last write wins by broker order, so a late message can overwrite newer totals;
    this sizes how often and by how much.  Messages without a numeric sender
    timestamp count as not late.
    """
    valid = M.valid_messages(messages)
    _, sent = M.timestamp_member()
    facts = M.one_per_message(valid.select(
        *MESSAGE_ID, "player", F.to_date(F.col("timestamp")).alias("day"),
        (F.unix_micros(F.col("timestamp")) / F.lit(1e6) - sent).alias("lag")))
    late = F.col("lag") > F.lit(float(lag_seconds))
    return facts.groupBy("player", "day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(late).cast("bigint").alias("n_late"),
        F.max(F.when(late, F.col("lag"))).alias("max_lag_seconds"))
