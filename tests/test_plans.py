"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rentlens.operators.lookups import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_ROWS_SETTING,
    Lookup,
    prepare_lookup_side,
)
from rentlens.operators.ranking import top_n_per_group
from rentlens.plans import datasets, geography, ingest
from tests.support import configured, get_physical_plan


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_borough_left_join_scans_listings_once(spark, tables):
    assert (
        get_physical_plan(geography.listings_in_boroughs(spark, tables)).count(
            "FileScan"
        )
        == 1
    )


def test_scrape_files_are_parsed_once(spark, tables):
    assert (
        get_physical_plan(ingest.read_listing_files(spark, tables)).count(
            "from_json(StructField(content"
        )
        == 1
    )


def test_train_val_test_split_does_not_shuffle(spark, tables):
    assert (
        _count_shuffles(get_physical_plan(datasets.split_train_val_test(spark, tables)))
        == 0
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            spark.range(100).withColumn("g", col("id") % 2), ["g"], ["id"], 3
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(spark):
    small_thresholds = {
        BROADCAST_LIMIT_SETTING: 0,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, small_thresholds):
        facts_df = spark.range(100_000, numPartitions=8).selectExpr(
            "id AS fact", "if(id % 10 = 0, id, 0) AS id"
        )
        joined_df = facts_df.join(prepare_lookup_side(spark.range(1000)), "id")
        assert len(joined_df.collect()) == 90_100
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END AS key"
    facts_df = spark.range(12_000).selectExpr("id AS fact", key_expr)
    lookup_df = spark.range(1000).selectExpr("id", "-id AS value")
    extra_condition = col("fact") % 5 != -col("value") % 5
    settings = {
        BROADCAST_LIMIT_SETTING: 1000,
        HOT_KEY_ROWS_SETTING: 50,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        joined_df = Lookup.of(lookup_df, ["id"]).join(
            facts_df, ["key"], how, extra_condition
        )
        result_pdf = (
            joined_df.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("fact", ignore_index=True)
        )
    expected_pdf = (
        facts_df.join(lookup_df, (col("key") == col("id")) & extra_condition, how)
        .drop("id")
        .orderBy("fact")
        .toPandas()
    )
    assert result_pdf.drop(columns="task").equals(expected_pdf)
    assert result_pdf.task.value_counts(normalize=True).max() < 0.25
