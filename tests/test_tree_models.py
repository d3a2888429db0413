"""Tests for the boosted-tree model: holdout accuracy, persistence and hyperparameter search."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import stddev
from rentlens.plans import datasets, tree_models
from rentlens.plans.enrichment_sql import ENRICH_LISTINGS
from rentlens.settings import TreeSearch
from rentlens.sources.tables import read_json_document
from tests.support import assert_matches_sql, r_squared


@pytest.fixture(scope="module")
def trained(spark, large_tables):
    return tree_models.train_on_historical_listings(spark, large_tables)


def test_metrics_match_saved_predictions(trained):
    metrics = trained.evaluate().first()
    predictions = trained.table("predictions").toPandas()
    abs_errors = predictions.residual.abs()
    has_positive_price = predictions.price > 0
    assert (
        metrics.test_rows
        == len(predictions)
        == math.ceil((metrics.train_rows + metrics.test_rows) / 5)
    )
    expected = (
        100 * (abs_errors / predictions.price)[has_positive_price].mean(),
        abs_errors.mean(),
        math.sqrt((abs_errors**2).mean()),
        r_squared(predictions),
    )
    assert (metrics.mape, metrics.mae, metrics.rmse, metrics.r2) == pytest.approx(
        expected
    )
    assert metrics.r2 > 0.5


def test_search_saves_best_candidate(spark, trained, tmp_path):
    pipeline = tree_models.ModelPipeline(spark, str(tmp_path))
    trained.table("train").write.parquet(pipeline.path("train"))
    cv_results = pipeline.tune(
        TreeSearch(candidates=3, folds=3, max_trees=2)
    ).toPandas()
    prices = pipeline.table("train").toPandas().price
    best = cv_results[cv_results.is_best]
    assert (
        len(cv_results) == 9
        and set(cv_results.trees_grown) == {2}
        and best.fold_rows.sum() == len(prices)
    )
    assert (
        best.rmse.mean() == pytest.approx(cv_results.mean_rmse.min())
        and best.rmse.mean() < prices.std()
    )
    assert (
        read_json_document(spark, pipeline.path("tree_settings"))["trees"]
        == best.trees.iloc[0]
    )


def test_saved_model_shape_matches_saved_hyperparameters(spark, trained):
    hyperparams = read_json_document(spark, trained.path("tree_settings"))
    assert (
        trained.model().forest.features.shape
        == (hyperparams["trees"], hyperparams["depth"])
        == (500, 6)
    )


def test_full_search_trains_sampled_number_of_trees(spark, tables):
    cv_results = tree_models.tune_price_model(spark, tables).toPandas()
    best = cv_results[cv_results.is_best]
    assert (
        len(cv_results) == 100
        and cv_results.trees_grown.equals(cv_results.trees)
        and cv_results.trees.min() >= 500
    )
    assert best.candidate.nunique() == 1 and best.rmse.mean() == pytest.approx(
        cv_results.mean_rmse.min()
    )
    assert (
        best.rmse.mean()
        < 0.75
        * datasets.load_modelling_rows(spark, tables).agg(stddev("price")).first()[0]
    )


def test_predictions_increase_with_price_band(spark, large_tables):
    bands = (
        tree_models.error_by_price_band(spark, large_tables)
        .toPandas()
        .set_index("band_start")
        .sort_index()
    )
    assert bands.test_rows.sum() == math.ceil(bands.all_rows.sum() / 5)
    assert bands.mean_predicted.loc[1000:4000].is_monotonic_increasing
    evaluated_bands = bands[bands.test_rows > 0]
    assert (evaluated_bands.mae >= evaluated_bands.bias.abs() - 1e-9).all() and (
        evaluated_bands.mean_price // 1000 * 1000 == evaluated_bands.index
    ).all()


def test_scoring_covers_all_new_listings_and_beats_mean_baseline(spark, tables, duck):
    scored_df = tree_models.score_new_listings(spark, tables)
    expected_sql = f"SELECT id, borough_id, zone_id, price FROM ({ENRICH_LISTINGS})"
    assert_matches_sql(scored_df.drop("predicted", "residual"), duck, expected_sql)
    assert r_squared(scored_df.toPandas()) > 0
