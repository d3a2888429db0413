"""Tests for ranking, quantiles, profiling and sampling against NumPy, using many range partitions."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from rentlens.operators import profile, quantiles, ranking, sampling
from rentlens.operators.lookups import collect_bounded, create_local_table
from rentlens.operators.metrics import regression_metrics
from rentlens.plans import datasets, market, quality
from rentlens.plans.sightings_sql import FIRST_SIGHTINGS
from tests.support import configured, connect_duckdb, collect_sorted_tuples

_RNG = np.random.default_rng(11)
VALUES_BY_GROUP = {
    "hot": np.round(_RNG.lognormal(7, 1, 700)).tolist(),
    "repeats": [5.0] * 200 + [1.0, 9.0],
    "known": [1.0, 2.0, 4.0, 10.0],
    "single": [3.0],
    None: [-2.0, 8.0],
}


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture(scope="module")
def values(spark):
    pairs = [
        (group, value)
        for group, group_values in VALUES_BY_GROUP.items()
        for value in [*group_values, None]
    ] + [("nulls", None)]
    return create_local_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at bigint, g string, x double",
    )


def test_row_index_is_dense_and_ordered(values):
    indexed_df = ranking.with_row_index(values.repartition(5), [desc("at")])
    assert [row.at for row in indexed_df.collect()] == list(
        reversed(range(values.count()))
    )
    assert [row.row_index for row in indexed_df.collect()] == list(
        range(values.count())
    )
    assert ranking.with_row_index(values.limit(0), ["at"]).isEmpty()


def test_running_total_accumulates_across_partitions(values):
    totals = (
        ranking.with_running_total(values.dropna(subset="x"), ["g"], ["at"], "x")
        .orderBy("at")
        .collect()
    )
    for group, group_values in VALUES_BY_GROUP.items():
        actual = [(row.running_total, row.total) for row in totals if row.g == group]
        assert actual == [
            (running_total, sum(group_values))
            for running_total in accumulate(group_values)
        ]


def test_changes_are_counted_across_partitions(values):
    changes_df = ranking.summarize_changes(values.dropna(subset="x"), "g", ["at"], "x")
    actual = {key: stats for key, *stats in changes_df.collect()}
    for group, group_values in VALUES_BY_GROUP.items():
        decreases = sum(b < a for a, b in pairwise(group_values))
        increases = sum(b > a for a, b in pairwise(group_values))
        assert actual[group] == [
            len(group_values),
            group_values[0],
            group_values[-1],
            min(group_values),
            decreases,
            increases,
        ]


def test_quantiles_match_numpy(values):
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    actual = {
        group: stats
        for group, *stats in quantiles.summarize(
            values, ["g"], "x", probabilities
        ).collect()
    }
    assert actual.pop("nulls") == [1, 0, None, None, None, None, None]
    for group, group_values in VALUES_BY_GROUP.items():
        expected = [
            len(group_values) + 1,
            len(group_values),
            np.mean(group_values),
            *np.quantile(group_values, list(probabilities.values())),
        ]
        assert actual[group] == pytest.approx(expected)


def test_boxplot_whiskers_end_between_quartiles_and_fences(spark, values):
    skewed_df = create_local_table(
        spark,
        [(0, "lopsided", x) for x in (1.0, 100.0, 100.0, 100.0)],
        values.schema.toDDL(),
    )
    boxplot_df = quantiles.boxplot_stats(values.union(skewed_df), ["g"], "x")
    actual = {
        g: stats
        for g, *stats in collect_sorted_tuples(
            boxplot_df,
            "g",
            "whisker_low",
            "whisker_high",
            "outliers_low",
            "outliers_high",
        )
    }
    assert actual["repeats"] == [5, 5, 1, 1]
    assert actual["lopsided"] == [75.25, 100, 1, 0]
    assert actual[None] == [-2, 8, 0, 0]


def test_describe_matches_numpy_with_outliers_and_nulls(spark):
    clustered = [*_RNG.normal(51.5, 0.1, 999).tolist(), 1e12]
    uniform = _RNG.uniform(-3, 3, 1000).tolist()
    rows = [
        (a, b, 7, None, 2.0 if a == 1e12 else None)
        for a, b in zip(clustered, uniform, strict=True)
    ]
    df = create_local_table(
        spark,
        rows,
        "crowded double, smooth double, constant int, empty double, single double",
    )
    actual = {
        name: stats for name, *stats in profile.describe(df, df.columns).collect()
    }
    for name, column in {
        "crowded": clustered,
        "smooth": uniform,
        "constant": [7] * 1000,
    }.items():
        expected_quantiles = np.quantile(column, [0, 0.25, 0.5, 0.75, 1])
        assert actual[name] == pytest.approx(
            [1000, np.mean(column), np.std(column, ddof=1), *expected_quantiles],
            rel=1e-10,
        )
    assert actual["empty"] == [0] + [None] * 7
    assert actual["single"] == [1, 2, None, 2, 2, 2, 2, 2]


def test_histograms_of_varying_constant_and_all_null_columns(spark):
    rows = [(x, 7, None) for x in (0.0, 1.0, 4.0, None)]
    df = create_local_table(spark, rows, "plain double, constant int, empty double")
    assert collect_sorted_tuples(profile.histograms(df, df.columns, 2)) == [
        ("constant", 0, 6.5, 7.0, 0),
        ("constant", 1, 7.0, 7.5, 4),
        ("plain", 0, 0.0, 2.0, 2),
        ("plain", 1, 2.0, 4.0, 1),
    ]


def test_null_profile_ranks_columns_and_treats_empty_string_as_non_null(spark):
    df = create_local_table(
        spark,
        [("", None, None), (None, None, None)],
        "some string, none string, also_none int",
    )
    assert collect_sorted_tuples(profile.null_profile(df)) == [
        ("also_none", 2, 1.0, True, 1),
        ("none", 2, 1.0, True, 2),
        ("some", 1, 0.5, False, 3),
    ]


def test_regression_metrics_match_known_values(spark):
    rows = [("a", 100, 110.0), ("a", 200, 180.0), ("free", 0, 5.0)]
    df = create_local_table(spark, rows, "g string, price int, predicted double")
    metrics, zero_price_metrics = collect_sorted_tuples(
        regression_metrics(df, ["g"]), "g", "mape", "mae", "r2"
    )
    assert metrics == pytest.approx(("a", 10, 15, 0.9))
    assert zero_price_metrics == ("free", None, 5, None)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 10**12), max_size=20),
    st.sampled_from([0.0, 0.15, 0.2, 0.7, 1.0]),
)
def test_quotas_sum_to_sample_size_and_are_within_one_of_proportional(sizes, fraction):
    quotas = sampling.allocate_stratum_quotas(sizes, fraction)
    sample_size = math.ceil(Fraction(str(fraction)) * sum(sizes))
    assert sum(quotas) == sample_size
    for size, quota in zip(sizes, quotas, strict=True):
        assert (
            quota <= size
            and abs(quota - Fraction(sample_size * size, sum(sizes) or 1)) < 1
        )


def test_split_breaks_remainder_ties_by_stratum_name(spark):
    df = create_local_table(
        spark,
        enumerate(["é", "b", "B", "a", None, "c", "d", "e"]),
        "at bigint, g string",
    )
    split_df = sampling.with_split(df, ["at"], "g", {"test": 0.2, "val": 0.15}, 1)
    assert collect_sorted_tuples(split_df.where("split != 'train'"), "g", "split") == [
        ("B", "test"),
        ("a", "test"),
        ("b", "val"),
    ]
    assert sampling.with_split(df.limit(0), ["at"], "g", {"test": 0.2}, 1).isEmpty()


@pytest.mark.parametrize(
    "ranked_rows", [100, 1], ids=["one histogram", "two histograms"]
)
def test_histogram_based_split_matches_full_ranking(values, monkeypatch, ranked_rows):
    def collect_split():
        return collect_sorted_tuples(
            sampling.with_split(values, ["at"], "g", datasets.TRAIN_VAL_TEST, 1),
            "at",
            "split",
        )

    expected = collect_split()
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", ranked_rows)
    assert collect_split() == expected


def test_sampling_depends_on_seed_but_not_input_order(values):
    def split_and_shuffle(df, seed):
        split_df = sampling.with_split(df, ["at"], "g", {"test": 0.2}, seed)
        shuffled_df = sampling.with_shuffle_index(df, ["at"], seed)
        return collect_sorted_tuples(split_df, "at", "split"), collect_sorted_tuples(
            shuffled_df, "at", "shuffle_index"
        )

    baseline = split_and_shuffle(values, 1)
    reseeded = split_and_shuffle(values, 2)
    assert baseline == split_and_shuffle(
        values.repartition(3).sortWithinPartitions(desc("x")), 1
    )
    assert baseline[0] != reseeded[0] and baseline[1] != reseeded[1]


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = sampling.with_fold(spark.range(23), ["id"], 5, 1)
    assert collect_sorted_tuples(folds_df.groupBy("fold").count()) == [
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 4),
        (5, 4),
    ]


def test_two_and_three_way_splits_meet_quotas_and_share_test_set(spark, tables, duck):
    two_way = collect_sorted_tuples(datasets.split_train_test(spark, tables))
    three_way = collect_sorted_tuples(datasets.split_train_val_test(spark, tables))
    rows = duck.sql(
        "SELECT row_id, borough FROM past_listings WHERE price < 10000 ORDER BY row_id"
    ).fetchall()
    assert [row[:2] for row in two_way] == rows
    assert two_way == [
        (*row, "train" if split == "val" else split) for *row, split in three_way
    ]
    remaining = Counter(borough for _, borough in rows)
    for name, fraction in (("test", Fraction(1, 5)), ("val", Fraction(3, 20))):
        sample_size = math.ceil(fraction * remaining.total())
        exact_quotas = {
            borough: Fraction(sample_size * size, remaining.total())
            for borough, size in remaining.items()
        }
        quotas = Counter(
            {borough: math.floor(quota) for borough, quota in exact_quotas.items()}
        )
        quotas.update(
            sorted(
                exact_quotas,
                key=lambda borough: (-(exact_quotas[borough] % 1), borough),
            )[: sample_size - quotas.total()]
        )
        assert (
            Counter(borough for _, borough, split in three_way if split == name)
            == quotas
        )
        remaining -= quotas


def test_shuffle_index_is_uncorrelated_with_input_columns(spark, tables, duck):
    shuffled = datasets.shuffle_listings(spark, tables).toPandas()
    [(row_count,)] = duck.sql("SELECT count(*) FROM past_listings").fetchall()
    assert (
        sorted(shuffled.shuffle_index) == list(range(row_count))
        and shuffled.row_id.is_unique
    )
    for name in ("row_id", "price", "borough"):
        assert abs(shuffled.shuffle_index.corr(shuffled[name].rank())) < 0.15


def test_approximate_quartiles_are_observed_rents_within_rank_tolerance(
    spark, large_tables
):
    sql = f"SELECT outcode, list(rent) FROM {FIRST_SIGHTINGS} WHERE outcode IS NOT NULL AND rent IS NOT NULL GROUP BY 1"
    rents_by_outcode = {
        outcode: np.array(group_values)
        for outcode, group_values in connect_duckdb(large_tables).sql(sql).fetchall()
    }
    actual = market.rent_quartiles_approx(spark, large_tables).collect()
    assert len(actual) == len(rents_by_outcode)
    for outcode, n, minimum, *quartiles, maximum in actual:
        rents = rents_by_outcode[outcode]
        assert (n, minimum, maximum) == (len(rents), rents.min(), rents.max())
        for p, rent in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert rent in rents
            assert (rents <= rent).sum() >= (p - 0.01) * n - 1 and (
                rents < rent
            ).sum() <= (p + 0.01) * n + 1


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, '', NULL) AS blank"
    )
    baseline, duplicated = (
        profile.approximate_distinct_counts(input_df, [], df.columns).first()
        for input_df in (df, df.union(df).repartition(7))
    )
    assert (
        baseline.id == duplicated.id == pytest.approx(100_000, rel=0.05)
        and baseline.blank == duplicated.blank == 1
    )


def test_distinct_estimates_are_within_five_percent(spark, large_tables):
    exact = connect_duckdb(large_tables).sql("""
        SELECT if(grouping(outcode) = 1, 'all', 'outcode'), coalesce(outcode, 'all'), count(*), count(DISTINCT id),
               count(DISTINCT nearest_stations[1].name)
        FROM raw_listings WHERE id IS NOT NULL GROUP BY ROLLUP (outcode)
        HAVING outcode IS NOT NULL OR grouping(outcode) = 1 ORDER BY 1, 2""")
    estimates = collect_sorted_tuples(
        quality.distinct_listings_approx(spark, large_tables)
    )
    for actual, expected in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=2
        )
