"""Order-dependent operators that avoid processing a whole table or group in a single task.

Rows are range-partitioned into similar sizes, so a large group spans many partitions. Each partition is
processed independently, and only per-partition summary rows are combined across partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rentlens.functions.binding import array_literal
from rentlens.session import checkpoint_dataframe

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str = "row_index"
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add a consecutive 0-based row index."""
    position = monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    # Range boundaries are sampled, so checkpoint to keep them stable when the data is read a second time.
    partitioned = checkpoint_dataframe(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(index_col, position)
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = array_literal(list(offsets), "bigint")[col("_range")]
    return partitioned.withColumn(index_col, col(index_col) + offset).drop("_range")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add the 1-based row number (`place`), `running_total` of `weight_col`, and `total` within each group."""
    partitioned = checkpoint_dataframe(
        _range_partition(df, [*group_cols, *order_by]).withColumn(
            "_group", struct(lit(0), *group_cols)
        )
    )
    # This window stays small: it has one row per range partition that the group spans.
    offset_window = Window.partitionBy("_group").orderBy("_range")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(count("*").alias("_rows"), F.sum(weight_col).alias("_weight"))
        .select(
            "_group",
            "_range",
            (F.sum("_rows").over(offset_window) - col("_rows")).alias("_rows_before"),
            (F.sum("_weight").over(offset_window) - col("_weight")).alias(
                "_weight_before"
            ),
            F.sum("_weight").over(total_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(offsets.hint("merge"), ["_group", "_range"]).select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(partition_window)).alias("place"),
        (col("_weight_before") + F.sum(weight_col).over(running_window)).alias(
            "running_total"
        ),
        "total",
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based `place`. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def summarize_changes(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Summarize how a non-null value changes for each key. `order_by` must be unique within a key.

    Returns the number of `observations`, the `first`, `last` and `lowest` value, and counts of `falls` and `rises`.
    """
    current = col(value_col)
    previous = lag(value_col).over(Window.partitionBy(key, "_range").orderBy(*order_by))
    partition_summaries = (
        _range_partition(df, [key, *order_by])
        .withColumn("_before", previous)
        .groupBy(key, "_range")
        .agg(
            count("*").alias("observations"),
            min_by(value_col, struct(*order_by)).alias("first"),
            max_by(value_col, struct(*order_by)).alias("last"),
            F.min(value_col).alias("lowest"),
            count_if(current < col("_before")).alias("falls"),
            count_if(current > col("_before")).alias("rises"),
        )
    )
    return (
        partition_summaries.withColumn(
            "_before", lag("last").over(Window.partitionBy(key).orderBy("_range"))
        )
        .groupBy(key)
        .agg(
            F.sum("observations").alias("observations"),
            min_by("first", "_range").alias("first"),
            max_by("last", "_range").alias("last"),
            F.min("lowest").alias("lowest"),
            (F.sum("falls") + count_if(col("first") < col("_before"))).alias("falls"),
            (F.sum("rises") + count_if(col("first") > col("_before"))).alias("rises"),
        )
    )
