"""Repair of rejected messages, so that what they still say reaches the profiles.

Two faults can be mended.  A message that was cut short is kept up to its last whole member.
One that does not name its player takes the name from the message key.  Only the few rejected
messages go through Python here.
"""

import json
import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragline.operators import records as R
from fragline.operators import versions as V
from fragline.schemas import COUNTERS, GUARDED_METRICS, MESSAGE_ID

APPLIED = sorted((*COUNTERS, *GUARDED_METRICS, "tier", "timestamp"))
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{},]', re.DOTALL)
#: What may end a string, a literal, a number, a member or an element that was cut anywhere in it.
_STRING_ENDS = ("", '"', 'n"', *('0' * n + '"' for n in range(1, 5)))
_WORD_ENDS = tuple(word[n:] for word in ("true", "false", "null", "NaN", "Infinity") for n in range(1, len(word)))
_ENDS = (*map("".join, product(_STRING_ENDS, ("", ":0"))), "0", '"":0', *_WORD_ENDS)


def _reads(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def completed(text: str) -> str | None:
    """An object that was cut short, up to its last comma at the top level; None for other texts."""
    open_brackets, comma = [], None
    if not text.lstrip(" \t\r\n").startswith("{"):
        return None
    for token in _TOKEN.finditer(text):
        kind = token.group()
        if kind in "[{":
            open_brackets.append("]" if kind == "[" else "}")
        elif kind in "]}":
            if not open_brackets or open_brackets.pop() != kind:
                return None
        elif kind == "," and len(open_brackets) == 1:
            comma = token.start()
    closing = "".join(reversed(open_brackets))
    if comma is None or not closing or not any(_reads(text + end + closing) for end in _ENDS):
        return None
    return text[:comma] + "}"


def repaired(reason: str, value: bytes | None, key: bytes | None) -> tuple[str, str, str] | None:
    """``(player, value, message)``: the repaired text, and the same with its player in it."""
    try:
        text = bytes(value or b"").decode()
        text = completed(text) if reason == "bad_json" else text
        record = json.loads(text) if text else None
        if not isinstance(record, dict):
            return None
        if isinstance(record.get("player"), str):
            return record["player"], text, text
        if key is None:
            return None
        player = bytes(key).decode()
    except ValueError:
        return None
    # Of members that repeat a name, the last one counts.
    named = text.rstrip(" \t\r\n")[:-1] + ", " * bool(record) + json.dumps({"player": player})[1:]
    return player, text, named


def repaired_messages(rejected: DataFrame) -> DataFrame:
    """``rejected`` messages with ``player``, ``repaired`` text and ``message``, NULL where they stay rejected."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [repaired(*row) or (None, None, None) for row in zip(batch["reason"], batch["value"], batch["key"])]
            yield batch.drop(columns=["value", "key"]).assign(
                **{c: pd.Series([f[k] for f in found], index=batch.index, dtype=object) for k, c in enumerate(("player", "repaired", "message"))})

    columns = rejected.select(*MESSAGE_ID, "reason", "seq", "value", "key")
    return columns.mapInPandas(run, "topic string, partition int, offset long, reason string, seq binary, "
                                    "player string, repaired string, message string")


def changes_of(messages: DataFrame) -> DataFrame:
    """The profile changes of repaired messages, each at its own place in message order."""
    sent = messages.where("message IS NOT NULL").select(*MESSAGE_ID, "seq", F.col("message").cast("binary").alias("value"))
    return V.message_changes(R.message_records(sent, order="seq", rounded=False))


def with_applied(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per rejected message, with the fields that ``profiles`` (as changes) take from it."""
    current = profiles.where(F.col(V.MEMBER).isNull()).select(F.col("player").alias("of"), *(F.col(c)["at"].alias(f"_{c}") for c in APPLIED))
    rows = messages.join(current, F.col("player") == F.col("of"), "left")
    applied = F.filter(F.array(*(F.when(F.col(f"_{c}") == F.col("seq"), c) for c in APPLIED)), lambda c: c.isNotNull())
    return rows.select(*MESSAGE_ID, "reason", "player", F.col("repaired").alias("value"),
                       F.when(F.col("player").isNotNull(), applied).alias("applied"))
