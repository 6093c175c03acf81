"""Stats messages: identity, order, validity, and the two decodes.

A message is a row in the shape of a Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``).  ``topic, partition,
offset`` identify it: a row delivered twice carries the same identity and
the same bytes.  Messages are ordered by broker time, then partition, then
offset; that order decides which message is "latest".

Two decodes exist because the two processing paths disagree:

* the cleaning decode (``clean_counters``) keeps every present value, turning
  text such as ``"1,155"`` into a number and junk into 0.0, and keeps
  absence distinct from zero;
* the typed decode (``typed_columns``) reads the fixed eleven-field schema
  and keeps only JSON numbers, so ``"155"`` becomes NULL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragline.functions import json_decode as J
from fragline.functions.numbers import clean_text_number, is_numeric_text
from fragline.functions.text import json_number_text
from fragline.schemas import COUNTERS, KNOWN_MEMBERS, MESSAGE_ID

MEMBERS = "_members"
TEXT = "_text"

REASONS = ("null_value", "bad_json", "missing_player")


def sortable_long(c: Column) -> Column:
    """A BIGINT as 8 bytes whose unsigned byte order is the number order."""
    flipped = c.cast("bigint").bitwiseXOR(F.lit(-(2 ** 63)))
    return F.lpad(F.hex(flipped), 16, "0")


def message_order(df: DataFrame) -> Column:
    """The order of messages (broker timestamp, then partition, then offset) as one
    BINARY key: comparing it is a single byte comparison, which keeps the many
    ``max_by`` aggregates of a merge small and fast."""
    return F.unhex(F.concat(sortable_long(F.unix_micros(df["timestamp"])),
                            sortable_long(df["partition"]), sortable_long(df["offset"])))


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per message identity (duplicate deliveries carry identical bytes)."""
    return df.dropDuplicates(list(MESSAGE_ID))


def with_document(messages: DataFrame) -> DataFrame:
    """Parse each message once and lay out its members in stages.

    Stage 1 parses the text; stage 2 judges it and finds its members; stage 3 lays the
    known ones out as columns.  Later expressions refer to these columns instead
    of repeating the extraction, which keeps the generated code small and
    every member extracted once per row.
    """
    # Of members that repeat a name, the last one counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = (messages.withColumn(TEXT, J.message_text(F.col("value")))
                  .withColumn(ENVELOPE, J.parse_envelope(F.col(TEXT))))
    df = df.select("*", J.is_json_object(F.col("value"), F.col(TEXT), F.col(ENVELOPE)).alias(IS_OBJECT),
                   J.members(F.col(TEXT), F.col(ENVELOPE)).alias(MEMBERS))
    # ``spark_partition_id() >= 0`` always holds.  It makes the last stage
    # non-deterministic, so a filter on these columns (the validity filter)
    # stays above the decode instead of being pushed below it, which would
    # parse every message a second time inside the filter.
    barrier = F.spark_partition_id() >= 0
    return df.select("*", *[F.when(barrier, F.col(MEMBERS)[f]).alias(_x(f)) for f in KNOWN_MEMBERS])


IS_OBJECT = "_is_object"
ENVELOPE = "_envelope"


def _x(name: str) -> str:
    return f"_x_{name}"


def doc_member(name: str) -> Column:
    return F.col(_x(name))


def member_kind(name: str) -> Column:
    return J.kind(doc_member(name))


def rejection_reason() -> Column:
    """Why a message is rejected, or NULL for a valid one.

    Valid: one complete JSON object whose ``player`` member is a JSON string.
    """
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
             .when(~F.col(IS_OBJECT), F.lit("bad_json"))
             .when(~F.coalesce(J.is_string(doc_member("player")), F.lit(False)), F.lit("missing_player")))


def with_validity(messages: DataFrame) -> DataFrame:
    """Decode and add ``reason`` (NULL when valid), ``valid`` and the ``player`` string."""
    df = with_document(messages)
    df = df.withColumn("reason", rejection_reason())
    return (df.withColumn("valid", F.col("reason").isNull())
              .withColumn("player", F.when(F.col("valid"), doc_member("player"))))


def valid_messages(messages: DataFrame) -> DataFrame:
    return with_validity(messages).where(F.col("valid"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with their reason: topic, partition, offset, reason, value."""
    return (with_validity(messages).where(~F.col("valid"))
            .select(*MESSAGE_ID, "reason", "value"))


# ---- the cleaning decode -------------------------------------------------------------

def clean_member(name: str) -> Column:
    """The consumer's cleaning of one numeric member.

    Absent: NULL.  JSON number: its value (NaN kept).  true/false: 1.0/0.0.
    null, array, object: 0.0.  String: commas dropped, white space stripped,
    read as a number, else 0.0.
    """
    x = doc_member(name)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
             .when(J.is_string(x), clean_text_number(x))
             .when(J.is_true(x), F.lit(1.0))
             .otherwise(F.coalesce(J.as_double(x), F.lit(0.0))))


def clean_counters() -> list:
    return [clean_member(c).alias(c) for c in COUNTERS]


def audit_kind(name: str) -> Column:
    """How a numeric member arrived: absent, null, number, nan, boolean, array, object,
    numeric_text or junk_text."""
    x = doc_member(name)
    kind = member_kind(name)
    v = J.as_double(x)
    return (F.when(kind == "number",
                   F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit("nan"))
                    .otherwise(F.lit("number")))
             .when(kind == "string",
                   F.when(is_numeric_text(J.as_string(x)), F.lit("numeric_text"))
                    .otherwise(F.lit("junk_text")))
             .otherwise(kind))


def tier_member() -> tuple:
    """(set, value) of the ``tier`` member: set when present; the string as sent, and
    NULL for a JSON null or any non-string value (such as a bare NaN)."""
    x = doc_member("tier")
    return x.isNotNull(), J.as_string(x)


def timestamp_member() -> tuple:
    """(set, value) of the sender ``timestamp``: set when present, value when a JSON number."""
    x = doc_member("timestamp")
    return x.isNotNull(), J.as_double(x)


# ---- the typed decode ----------------------------------------------------------------

def typed_member(name: str) -> Column:
    """A member of the fixed schema: numbers only for numeric fields, strings only for
    player and tier; NULL otherwise and for anything but one complete JSON object."""
    x = doc_member(name)
    return F.when(F.col(IS_OBJECT), J.as_string(x) if name in ("player", "tier") else J.as_double(x))


def typed_columns() -> list:
    return [typed_member(n).alias(n) for n in
            ("player", "assists", "damage_received", "headshots", "tier", "traded",
             "kills", "matches", "deaths", "damage", "timestamp")]


# ---- the schemaless decode -----------------------------------------------------------

def member_texts() -> Column:
    """All members of a valid message as name -> text (see ``json_decode.texts``)."""
    return J.texts(F.col(MEMBERS))


def extra_texts() -> Column:
    """The unknown members of a valid message as name -> text."""
    return J.texts(F.map_filter(F.col(MEMBERS), lambda name, _: ~name.isin(*KNOWN_MEMBERS)))


def extra_members(fields: Column) -> Column:
    """The members of a ``fields`` map that are not part of the stat record."""
    known = F.array(*[F.lit(n) for n in KNOWN_MEMBERS])
    return F.map_filter(fields, lambda k, v: ~F.array_contains(known, k))
