"""Data profiling: missing values, frequencies, shares and distributions. Chart data is returned as DataFrames."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    stack,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from rentlens.operators.lookups import prepare_lookup_side, create_local_table
from rentlens.operators.quantiles import QUARTILES, quantile_columns
from rentlens.operators.ranking import with_running_total
from rentlens.session import checkpoint_dataframe

_SELECTION_BINS = 4096
_DENSITY_MARGIN = 3
# A theta sketch with 2^14 entries is exact up to that cardinality, and accurate to about 1% beyond it.
_SKETCH_SIZE_BITS = 14
_SKETCH_MERGE_PARTITIONS = 512


def _unpivot(
    df: DataFrame, values: Mapping[str, Column], key_col: str, *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, with the key in `key_col` and the value in `value`."""
    stack_args = [item for key, value in values.items() for item in (lit(key), value)]
    return df.select(
        stack(lit(len(values)), *stack_args).alias(key_col, "value"), *id_cols
    )


def with_overall_scope(df: DataFrame, group_col: str) -> DataFrame:
    """Emit each row with `scope` and `name` set to 'all', and again under its own group if `group_col` is not null."""
    scopes = stack(
        lit(2), lit("all"), lit("all"), lit(group_col), col(group_col)
    ).alias("scope", "name")
    return df.select(scopes, "*").filter(col("name").isNotNull())


def condition_shares(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the `count` of rows matching each named `condition` and their `share` of all rows, in a single pass."""
    counts = df.agg(
        count("*").alias("total"),
        array(*map(count_if, conditions.values())).alias("counts"),
    )
    named_counts = counts.select(
        "total", explode(map_from_arrays(lit(list(conditions)), "counts"))
    )
    return named_counts.selectExpr(
        "key AS condition", "value AS count", "try_divide(value, total) AS share"
    )


def null_profile(df: DataFrame, sparse_threshold: float = 0.95) -> DataFrame:
    """Return each column's null count, null share, sparsity flag and rank (`place`) by descending null count."""
    return missing_value_profile(
        df, {name: col(name).isNull() for name in df.columns}, sparse_threshold
    )


def missing_value_profile(
    df: DataFrame,
    missing_conditions: Mapping[str, Column],
    sparse_threshold: float = 0.95,
) -> DataFrame:
    """Return a `null_profile` using a custom missing-value condition for each column."""
    ranking = sort_array(
        collect_list(
            struct((-col("count")).alias("rank"), "condition", "count", "share")
        )
    )
    column_stats = condition_shares(df, missing_conditions).select(
        posexplode(ranking).alias("position", "column")
    )
    return column_stats.select(
        col("column.condition").alias("column_name"),
        col("column.count").alias("null_count"),
        col("column.share").alias("null_share"),
        coalesce(col("column.share") > sparse_threshold, lit(False)).alias("is_sparse"),
        (col("position") + 1).alias("place"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `count` of each non-null `value`, cast to string, and its `share` within its `column_name`."""
    values = _unpivot(
        df, {name: col(name).cast("string") for name in columns}, "column_name"
    )
    counts = (
        values.filter(col("value").isNotNull()).groupBy("column_name", "value").count()
    )
    # Safe to broadcast: at most one row per requested column.
    totals = broadcast(counts.groupBy("column_name").agg(F.sum("count").alias("total")))
    return counts.join(totals, "column_name").selectExpr(
        "column_name", "value", "count", "count / total AS share"
    )


def group_shares(
    df: DataFrame,
    dimensions: Sequence[str],
    count_col: str,
    non_null_dimensions: Sequence[str] = (),
) -> DataFrame:
    """Return the `count` and `share` of rows with a non-null `count_col`, per `dimension` and non-null `value`.

    The denominator is the total row count. For `non_null_dimensions`, it excludes rows where the dimension is null.
    """
    dimension_cols = {name: col(name).cast("string") for name in dimensions}
    values = _unpivot(
        df, dimension_cols, "dimension", col(count_col).isNotNull().alias("counted")
    )
    counts = checkpoint_dataframe(
        values.groupBy("dimension", "value").agg(
            count("*").alias("rows"), count_if("counted").alias("count")
        )
    )
    denominator_counts = counts.filter(
        col("value").isNotNull() | ~col("dimension").isin(list(non_null_dimensions))
    )
    totals = broadcast(
        denominator_counts.groupBy("dimension").agg(F.sum("rows").alias("total"))
    )
    shares = counts.filter(col("value").isNotNull()).join(totals, "dimension")
    return shares.selectExpr("dimension", "value", "count", "count / total AS share")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (`rows`) and exact distinct count (`values`) per `column_name`. Null counts as a value."""
    values = _unpivot(
        df, {name: col(name).cast("string") for name in columns}, "column_name"
    )
    counts = values.groupBy("column_name", "value").count().drop("value")
    zero_counts = create_local_table(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(F.sum("count").alias("rows"), count_if(col("count") > 0).alias("values"))
    )


def approximate_distinct_counts(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's exact row count (`rows`) and, under each column's name, its estimated non-null cardinality.

    A theta sketch keeps the smallest hashes, so its estimate is independent of duplicates and row order. Sketches
    are merged in two stages, because a group present in every partition receives one sketch from every task.
    """
    # Hash first: the sketch would ignore empty strings, which count as values here.
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in columns}
    sketches = [
        theta_sketch_agg(value, _SKETCH_SIZE_BITS).alias(name)
        for name, value in hashes.items()
    ]
    salted = df.withColumn("_salt", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
    partial_sketches = salted.groupBy(*group_cols, "_salt").agg(
        count("*").alias("rows"), *sketches
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_BITS)).alias(name)
        for name in columns
    ]
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"), *estimates
    )


def cumulative_share(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Rank keys by descending `count` of rows where `flag_col` is true, with `place` and cumulative share of all rows."""
    counts = df.groupBy(key).agg(
        count("*").alias("rows"), count_if(flag_col).alias("count")
    )
    ranked = with_running_total(counts, [], [desc("count"), key], "count")
    share = col("running_total") / ranked.select(F.sum("rows")).scalar()
    return ranked.select(
        key, "count", col("place").cast("int"), share.alias("cumulative_share")
    )


def _bin_index(value: Column, low: float, high: float, bins: int) -> Column:
    index = floor(bins * (value - low) / (high - low))
    return when(index >= bins, bins - 1).otherwise(index).cast("int")


def _widen_empty_range(low: float, high: float) -> tuple[float, float]:
    return (low, high) if low < high else (low - 0.5, high + 0.5)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Return an equal-width histogram of each column, including empty bins. The last bin includes the maximum."""
    bounds = df.agg(
        *[array(F.min(name), F.max(name)).cast("array<double>") for name in columns]
    ).first()
    ranges = {
        name: _widen_empty_range(*pair)
        for name, pair in zip(columns, bounds, strict=True)
        if pair[0] is not None
    }
    bin_edges = create_local_table(
        df.sparkSession,
        [
            (
                name,
                index,
                low + index * (high - low) / bins,
                low + (index + 1) * (high - low) / bins,
            )
            for name, (low, high) in ranges.items()
            for index in range(bins)
        ],
        "column_name string, bin int, bin_start double, bin_end double",
    )
    bin_indices = {
        name: _bin_index(col(name), *ranges.get(name, (0.0, 1.0)), bins)
        for name in columns
    }
    counts = (
        _unpivot(df, bin_indices, "column_name")
        .groupBy("column_name", col("value").alias("bin"))
        .count()
    )
    return bin_edges.join(counts, ["column_name", "bin"], "left").fillna({"count": 0})


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Continuous values rarely repeat, so grouping by value would shuffle the whole table. Instead, a fine-grained
    histogram locates the few bins that contain the quartiles, and only the values in those bins are ranked.
    """
    values = _unpivot(
        df, {name: col(name).cast("double") for name in columns}, "column_name"
    )
    agg_exprs = (
        "count(value)",
        "avg(value)",
        "stddev_samp(value)",
        "min(value)",
        "max(value)",
    )
    stats_by_column = {
        row[0]: row
        for row in values.groupBy("column_name").agg(*map(expr, agg_exprs)).collect()
    }
    stats = create_local_table(
        df.sparkSession,
        [
            stats_by_column.get(name, (name, 0, None, None, None, None))
            for name in columns
        ],
        "column_name string, n bigint, mean double, std double, minimum double, maximum double",
    )
    binned = (
        values.filter(col("value").isNotNull())
        .join(broadcast(stats), "column_name")
        .selectExpr(
            "column_name",
            "value",
            "n",
            f"coalesce(floor({_SELECTION_BINS} * try_divide(value - minimum, maximum - minimum)), 0) AS bin",
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("column_name").orderBy("bin")
    )
    contains_quartile = " OR ".join(
        f"before <= ceil({p}D * (n - 1)) AND before + count > floor({p}D * (n - 1))"
        for p in QUARTILES.values()
    )
    # Safe to broadcast: at most two bins per column and quartile.
    quartile_bins = broadcast(
        binned.groupBy("column_name", "n", "bin")
        .count()
        .withColumn("before", cumulative_count - col("count"))
        .filter(contains_quartile)
        .select("column_name", "bin", "before")
    )
    counts = (
        binned.join(quartile_bins, ["column_name", "bin"])
        .groupBy("column_name", "n", "before", "value")
        .count()
    )
    ranked = with_running_total(
        counts, ["column_name", "before"], ["value"], "count"
    ).selectExpr(
        "column_name", "value", "before + running_total AS running_total", "n AS total"
    )
    quartiles = ranked.groupBy("column_name").agg(*quantile_columns(QUARTILES))
    summary = stats.join(quartiles, "column_name", "left")
    return summary.select(
        "column_name", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def density_curves(
    df: DataFrame, group_col: str, value_col: str, num_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel `density` at each `point_no`, per non-null group with two or more distinct values.

    The bandwidth follows Scott's rule, and the curve extends three bandwidths beyond the minimum and maximum.
    Duplicate values are pre-aggregated into one weighted kernel.
    """
    non_null_df = df.filter(col(group_col).isNotNull() & col(value_col).isNotNull())
    samples = non_null_df.select(
        group_col, col(value_col).cast("double").alias("sample")
    )
    group_stats = (
        samples.groupBy(group_col)
        .agg(
            *map(
                expr,
                (
                    "count(*) n",
                    "min(sample) low",
                    "max(sample) high",
                    "stddev_samp(sample) deviation",
                ),
            )
        )
        .filter("low < high")
        .withColumn("h", expr("deviation * pow(n, -0.2D)"))
    )
    grid_point = f"low - {_DENSITY_MARGIN} * h + point_no * (high - low + {2 * _DENSITY_MARGIN} * h) / {num_points - 1}"
    kernel = f"count * exp(-pow((place - sample) / h, 2) / 2) / (n * h * {math.sqrt(2 * math.pi)!r}D)"
    return (
        samples.groupBy(group_col, "sample")
        .count()
        .join(prepare_lookup_side(group_stats), group_col)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("place", expr(grid_point))
        .groupBy(group_col, "point_no")
        .agg(F.max("place").alias(value_col), F.sum(expr(kernel)).alias("density"))
    )
