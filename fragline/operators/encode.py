"""Encoding stat rows as JSON message values (the producer's serialisation).

JSON is assembled from per-member tokens with built-in string functions so
that NULL becomes ``null`` and NaN the bare token ``NaN`` (``to_json`` would
drop NULL members and quote NaN).  Numbers are written as Python's
``json.dumps`` writes them.

``csv_message_values`` reproduces how the producer's CSV reader types a
column: within one file, a column whose non-missing cells are all plain
decimal numbers is numeric and its cells become JSON numbers (integers when
the column has no missing cell and no decimal point, floats otherwise);
every other column, and player and tier always, keeps its cells as JSON
strings; missing cells become ``NaN``.  The per-file typing is a grouped
aggregate joined back on the file name; Spark's adaptive execution
broadcasts it when small and splits a file that holds many rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragline.functions.numbers import MISSING_CELLS, PLAIN_DECIMAL_PATTERN
from fragline.functions.text import json_double, json_number_text, json_string
from fragline.schemas import COUNTERS, CSV_COLUMNS

MESSAGE_MEMBERS = CSV_COLUMNS + ("timestamp",)


def json_object(members) -> Column:
    """``members`` is a list of (name, token column); the object text in that order."""
    parts = [F.lit("{")]
    for i, (name, token) in enumerate(members):
        prefix = ("" if i == 0 else ", ") + json_string_literal(name) + ": "
        parts += [F.lit(prefix), token]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def json_string_literal(name: str) -> str:
    import json
    return json.dumps(name)


def encode_stat_row(df: DataFrame) -> Column:
    """The eleven message members of a typed stat row as UTF-8 JSON bytes."""
    members = []
    for name in MESSAGE_MEMBERS:
        col = F.col(name)
        token = json_string(col) if name in ("player", "tier") else json_double(col)
        members.append((name, token))
    return json_object(members).cast("binary")


def _is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_CELLS)


def csv_column_types(rows: DataFrame) -> DataFrame:
    """Per file and numeric column: whether it is numeric and whether it is written as floats."""
    aggs = []
    for c in COUNTERS:
        cell = F.col(c)
        present = ~_is_missing(cell)
        aggs += [
            F.bool_and(~present | cell.rlike(PLAIN_DECIMAL_PATTERN)).alias(f"{c}__numeric"),
            F.bool_or(~present | cell.contains(".")).alias(f"{c}__float"),
        ]
    return rows.groupBy("file_name").agg(*aggs)


def csv_message_values(rows: DataFrame, stamp: Column) -> DataFrame:
    """One JSON message value per validated CSV data row: line_id, value, plus the order.

    ``stamp`` is the send time (epoch seconds) written as the ``timestamp`` member.
    """
    typed = rows.join(csv_column_types(rows), "file_name", "left")
    members = []
    for name in CSV_COLUMNS:
        cell = F.col(name)
        if name in ("player", "tier"):
            token = F.when(_is_missing(cell), F.lit("NaN")).otherwise(json_string(cell))
        else:
            numeric = F.col(f"{name}__numeric")
            as_float = F.col(f"{name}__float")
            number = F.when(as_float, json_number_text(cell.try_cast("double"))) \
                      .otherwise(F.coalesce(cell.try_cast("decimal(38,0)").cast("string"),
                                            F.regexp_replace(F.trim(cell), "^[+]?(-?)0*(?=[0-9])", "$1")))
            token = (F.when(_is_missing(cell), F.lit("NaN"))
                      .when(numeric, number)
                      .otherwise(json_string(cell)))
        members.append((name, token))
    members.append(("timestamp", json_number_text(stamp)))
    keys = [c for c in ("line_id", "file_name", "line_no") if c in rows.columns]
    return typed.select(*keys, json_object(members).cast("binary").alias("value"))
