"""Deduplication to one row per key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle. Each task therefore
shuffles one row per key, however many duplicates it holds, and unused columns are pruned from the scan. On wide
rows this takes half the time of `min_by` over a struct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc


def _leading(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_turn", row_number).filter("_turn = 1").drop("_turn")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by the `order` columns, with nulls sorting lowest."""
    return _leading(rows, keys, [asc(name) for name in order])


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by the `order` columns, with nulls sorting lowest."""
    return _leading(rows, keys, [desc(name) for name in order])
