"""Joins of tables in which a few keys may have a large share of all rows."""

from pyspark.sql import DataFrame, functions as F

#: Rows with a key that more than one in so many rows have are joined without a shuffle.
HOT = 10_000


def joined(rows: DataFrame, table: DataFrame, key: list[str], total: int) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key once and says in ``n`` how many rows have it.

    A key with more than one in ``HOT`` of all ``total`` rows is sent to every task, and its
    rows stay where they are.  There are fewer than ``HOT`` such keys.  All others meet by a
    shuffle.
    """
    is_hot = F.col("n") > total / HOT
    hot, others = F.broadcast(table.where(is_hot).drop("n")), table.where(~is_hot).drop("n").hint("merge")
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(others, key))
