"""Tuning, training, evaluation and scoring for the boosted-tree rent model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, pmod

from rentlens.ml import trees
from rentlens.ml.boosting import TreeSettings
from rentlens.ml.stages import load_stage, save_stage
from rentlens.ml.trees import TreeModel
from rentlens.operators.lookups import prepare_lookup_side, create_local_table
from rentlens.operators.metrics import regression_metrics
from rentlens.operators.profile import with_overall_scope
from rentlens.plans import datasets
from rentlens.plans.enrichment import ENRICHED_KEY, enriched_listings
from rentlens.session import run_concurrently, make_temp_path
from rentlens.settings import SEED, Features, TreeSearch
from rentlens.sources.tables import (
    read_json_document,
    read_table,
    write_json_document,
    write_table,
)

# Spark conf keys that let a run shorten the hyperparameter search in the built-in queries.
SEARCH_CONF_KEYS = {
    "candidates": "spark.rentlens.searchCandidates",
    "max_trees": "spark.rentlens.searchMaxTrees",
    "trees_per_step": "spark.rentlens.searchTreesPerStep",
}

_PRICE_BAND_WIDTH = 1000


def get_search_config(spark: SparkSession) -> TreeSearch:
    """Return the default search config, overridden by any `SEARCH_CONF_KEYS` set on the session."""
    overrides = {
        field: spark.conf.get(conf_key, None)
        for field, conf_key in SEARCH_CONF_KEYS.items()
    }
    return TreeSearch(
        **{field: int(value) for field, value in overrides.items() if value}
    )


@dataclass(frozen=True)
class ModelPipeline:
    """Pipeline from feature rows to an evaluated model. Each step reads the outputs of earlier steps from `folder`."""

    spark: SparkSession
    folder: str
    keys: tuple[str, ...] = datasets.ROW_KEY
    features: Features = trees.DEFAULT_FEATURES
    seed: int = SEED

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read an output table: train, test, search, predictions or metrics."""
        return read_table(self.spark, self.path(name))

    def model(self) -> TreeModel:
        """Load the saved model with its categorical encodings."""
        return load_stage(self.spark, TreeModel, self.path("model"))

    def split(
        self, df: DataFrame, test_fraction: float = datasets.TEST_SHARE, **note: str
    ) -> None:
        """Split `df` and write the `train` and `test` tables."""
        datasets.write_split(
            df,
            self.keys,
            self.path("train"),
            self.path("test"),
            test_fraction,
            self.seed,
            **note,
        )

    def tune(self, search_config: TreeSearch, **note: str) -> DataFrame:
        """Cross-validate on the training set only. Write the best `tree_settings`, and all scores to `search`."""
        candidates = trees.cross_validate(
            self.table("train"), self.keys, search_config, self.features, self.seed
        )
        best = min(candidates, key=lambda candidate: candidate.mean_rmse)
        self.choose(best.settings, **note)
        return write_table(
            _build_search_report(self.spark, candidates, best),
            self.path("search"),
            **note,
        )

    def choose(self, settings: TreeSettings, **note: str) -> None:
        """Write the hyperparameters to `tree_settings` for `train` to read."""
        write_json_document(
            self.spark, self.path("tree_settings"), asdict(settings), **note
        )

    def train(self, **note: str) -> None:
        """Fit a model on the training set with the saved hyperparameters, and save it as `model`."""
        settings = TreeSettings(
            **read_json_document(self.spark, self.path("tree_settings"))
        )
        model = trees.fit_trees(
            self.table("train"), self.keys, settings, self.features, self.seed
        )
        save_stage(self.spark, model, self.path("model"), **note)

    def evaluate(self, **note: str) -> DataFrame:
        """Score the test set with the saved model, and write the `predictions` and `metrics` tables."""
        target = self.features.target
        predictions_df = trees.predict(self.model(), self.table("test")).select(
            *self.keys, target, "predicted"
        )
        residuals_df = predictions_df.withColumn(
            "residual", col(target) - col("predicted")
        )
        metrics_df = regression_metrics(
            write_table(residuals_df, self.path("predictions"), **note), actual=target
        ).select(
            self.table("train").select(count("*")).scalar().alias("train_rows"),
            col("n").alias("test_rows"),
            "mape",
            "mae",
            "rmse",
            col("variance").alias(f"{target}_variance"),
            "r2",
        )
        return write_table(metrics_df, self.path("metrics"), **note)


def _build_search_report(
    spark: SparkSession, candidates: list[trees.Candidate], best: trees.Candidate
) -> DataFrame:
    rows = []
    for candidate_id, candidate in enumerate(candidates, 1):
        params = candidate.settings
        other_params = f"l2_penalty={params.l2_penalty:.4f}, bagging_temperature={params.bagging_temperature:.4f}"
        candidate_values = (
            params.trees,
            candidate.trees_grown,
            params.learning_rate,
            params.depth,
            other_params,
        )
        for fold, fold_metrics in enumerate(
            zip(candidate.fold_rows, candidate.fold_rmse, strict=True), 1
        ):
            rows.append(
                (
                    candidate_id,
                    fold,
                    *candidate_values,
                    *fold_metrics,
                    candidate.mean_rmse,
                    candidate is best,
                )
            )
    return create_local_table(
        spark,
        rows,
        "candidate int, fold int, trees int, trees_grown int, learning_rate double, depth int, "
        "other_settings string, fold_rows bigint, rmse double, mean_rmse double, is_best boolean",
    )


def _split_historical_listings(spark: SparkSession, tables: str) -> ModelPipeline:
    pipeline = ModelPipeline(spark, make_temp_path(spark, "rent-model"))
    pipeline.split(
        datasets.load_modelling_rows(spark, tables).select(
            *pipeline.keys, *pipeline.features.inputs, "price"
        )
    )
    return pipeline


def train_on_historical_listings(spark: SparkSession, tables: str) -> ModelPipeline:
    """Split the historical listings and train a model with the default hyperparameters."""
    pipeline = _split_historical_listings(spark, tables)
    pipeline.choose(TreeSettings())
    pipeline.train()
    return pipeline


def tune_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Tune hyperparameters by random search with five-fold cross-validation, and save the best."""
    return _split_historical_listings(spark, tables).tune(get_search_config(spark))


def train_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the rent model from saved hyperparameters, then reload it and score the train and test sets."""
    pipeline = train_on_historical_listings(spark, tables)
    train_test_df = datasets.union_train_test(
        pipeline.table("train"), pipeline.table("test")
    )
    return trees.predict(pipeline.model(), train_test_df).select(
        "row_id", "split", "price", "predicted"
    )


def evaluate_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """Report the saved rent model's error metrics on the held-out test set."""
    return train_on_historical_listings(spark, tables).evaluate()


def price_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the rent model's input features by importance."""
    importances = trees.feature_importance(
        train_on_historical_listings(spark, tables).model()
    )
    rows = [(*importance, rank) for rank, importance in enumerate(importances, 1)]
    return create_local_table(
        spark, rows, "feature string, importance double, place int"
    )


def error_by_price_band(spark: SparkSession, tables: str) -> DataFrame:
    """Show where the rent model is biased, by comparing predicted with actual rent per price band."""

    def average_over_test_set(expression: str, alias: str):
        return expr(f"avg({expression}) FILTER (WHERE split = 'test')").alias(alias)

    band_start = (col("price") - pmod("price", lit(_PRICE_BAND_WIDTH))).alias(
        "band_start"
    )
    return (
        train_price_model(spark, tables)
        .groupBy(band_start)
        .agg(
            count("*").alias("all_rows"),
            count_if(col("split") == "test").alias("test_rows"),
            average_over_test_set("price", "mean_price"),
            average_over_test_set("predicted", "mean_predicted"),
            average_over_test_set("predicted - price", "bias"),
            average_over_test_set("abs(predicted - price)", "mae"),
        )
    )


def score_new_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Score newly scraped listings with the saved rent model, and compare predicted with asking rent."""
    model, listings_df = run_concurrently(
        spark,
        [
            lambda: train_on_historical_listings(spark, tables).model(),
            lambda: enriched_listings(spark, tables),
        ],
    )
    predictions_df = trees.predict(model, listings_df)
    return predictions_df.selectExpr(
        *ENRICHED_KEY, "price", "predicted", "price - predicted AS residual"
    )


def baseline_error_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute error metrics for a baseline that predicts the mean rent per borough and bedroom count."""
    listings_df = datasets.load_modelling_rows(spark, tables)
    group_keys = ["borough", "bedrooms"]
    means_df = prepare_lookup_side(
        listings_df.groupBy(*group_keys).agg(avg("price").alias("predicted"))
    )
    metrics_df = regression_metrics(
        with_overall_scope(listings_df.join(means_df, group_keys), "borough"),
        ["scope", "name"],
    )
    return metrics_df.select(
        "scope", "name", "n", "mape", "mae", "mse", "rmse", F.round("r2", 9).alias("r2")
    )
