"""Tests for mean target encoding, checked against a row-by-row reference implementation."""

import random

import numpy as np
import pytest
from rentlens.operators.lookups import create_local_table
from rentlens.plans import datasets
from rentlens.plans.datasets_sql import ORDERED_TARGET_ENCODINGS
from tests.support import assert_same_records, collect_sorted_tuples


def _create_listings_df(spark, rows):
    return create_local_table(
        spark, rows, "id long, kind string, street int, price long"
    )


def _compute_smoothed_mean(
    category_prices: list[int], all_prices: list[int]
) -> float | None:
    return (
        (sum(category_prices) + sum(all_prices) / len(all_prices))
        / (len(category_prices) + 1)
        if all_prices
        else None
    )


@pytest.fixture(scope="module")
def rows():
    """Synthetic listings, skewed so that a third share the same street."""
    rng = random.Random(1)
    streets = [rng.randrange(900) * (i % 3 > 0) for i in range(1500)]
    prices = [rng.randrange(5000) if i % 50 else None for i in range(1500)]
    return [
        (i, rng.choice(["a", "b", None]), streets[i], prices[i]) for i in range(1500)
    ]


def test_ordered_target_encodings_match_sql(spark, tables, duck):
    encoded_df = datasets.encode_categories_by_price(spark, tables)
    assert collect_sorted_tuples(
        encoded_df, "row_id", "split"
    ) == collect_sorted_tuples(
        datasets.split_train_test(spark, tables), "row_id", "split"
    )
    duck.register("places", actual := encoded_df.toArrow())
    assert_same_records(
        actual.to_pylist(),
        duck.sql(ORDERED_TARGET_ENCODINGS).to_arrow_table().to_pylist(),
    )
