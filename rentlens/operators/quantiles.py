"""Exact quantiles and box plot statistics for groups of any size.

Spark's `percentile` collects a group's distinct values in one task. Here, duplicate values are pre-aggregated before
the shuffle and ranks come from running totals over range partitions, so no task has to process a whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    percentile_approx,
    struct,
    when,
)

from rentlens.operators.ranking import with_running_total

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_FACTOR = 1.5


def quantile_columns(probabilities: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates over `value`, `running_total` and `total`, interpolating at p * (total - 1)."""

    def interpolate_quantile(probability: float) -> Column:
        position = f"{probability!r}D * (total - 1)"
        lower = f"min(if(running_total > floor({position}), value, NULL))"
        upper = f"min(if(running_total > ceil({position}), value, NULL))"
        return expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    return [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def _cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    counts = df.groupBy(*group_cols, col(value_col).cast("double").alias("_value")).agg(
        count("*").alias("rows"),
        count(value_col).alias("weight"),
        *[F.sum(name).alias(name) for name in sums],
    )
    return with_running_total(
        counts.withColumnRenamed("_value", "value"), group_cols, ["value"], "weight"
    )


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's `rows`, non-null count `n`, `mean`, quantiles and totals of `sums` in a single pass."""
    return (
        _cumulative_value_counts(df, group_cols, value_col, sums)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("weight").alias("n"),
            expr("try_divide(sum(value * weight), sum(weight))").alias("mean"),
            *quantile_columns(probabilities),
            *[F.sum(name).alias(name) for name in sums],
        )
    )


def boxplot_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's `n`, `mean`, `maximum`, quartiles, whiskers, and low and high outlier counts.

    A whisker ends at the most extreme value within 1.5 interquartile ranges of the box, and never inside the box.
    """
    ranked = _cumulative_value_counts(
        df.filter(col(value_col).isNotNull()), group_cols, value_col
    ).withColumn("_group", struct(*group_cols))
    quartiles = ranked.groupBy("_group").agg(*quantile_columns(QUARTILES))
    max_whisker_length = _WHISKER_IQR_FACTOR * (col("q3") - col("q1"))
    is_low_outlier = col("value") < col("q1") - max_whisker_length
    is_high_outlier = col("value") > col("q3") + max_whisker_length
    return (
        ranked.join(quartiles, "_group")
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.sum("weight").alias("n"),
            expr("sum(value * weight) / sum(weight)").alias("mean"),
            F.max("value").alias("maximum"),
            least(F.min(when(~is_low_outlier, col("value"))), "q1").alias(
                "whisker_low"
            ),
            greatest(F.max(when(~is_high_outlier, col("value"))), "q3").alias(
                "whisker_high"
            ),
            F.sum(when(is_low_outlier, col("weight")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(when(is_high_outlier, col("weight")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def approximate_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Return each group's exact `n`, min and max, and non-interpolated quartiles from one mergeable sketch."""
    sketch = percentile_approx(
        value_col, list(QUARTILES.values()), round(1 / rank_error)
    )
    summary = df.groupBy(*group_cols).agg(
        count(value_col).alias("n"),
        F.min(value_col).alias("minimum"),
        sketch.alias("sketch"),
        F.max(value_col).alias("maximum"),
    )
    quartiles = [col("sketch")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return summary.select(*group_cols, "n", "minimum", *quartiles, "maximum")
