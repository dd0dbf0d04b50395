"""Joins that keep a frequent key from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than this share of all rows, so at most this many keys are.
FREQUENT_KEYS = 1000


def by_shuffle(table: DataFrame) -> DataFrame:
    """A table that grows with the reports, to be joined by a shuffle whatever its size seems to be.

    Spark judges a table by the size of its compressed files.  A few MB of them
    can hold millions of ids, which must not be gathered in the driver.
    """
    return table.hint("merge")


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Inner or left join of many rows with a table that has one row for each key and its number of rows, ``copies``.

    The few keys with more than a thousandth of all rows are sent to every task,
    so their rows stay where they are; all others meet by a shuffle.
    """
    total = table.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") * FREQUENT_KEYS > total
    sent = F.broadcast(table.filter(frequent).drop("copies"))
    rest = rows.join(sent.select(keys), keys, "left_anti").join(
        table.filter(~frequent).drop("copies"), keys, how)
    return rows.join(sent, keys).unionByName(rest)
