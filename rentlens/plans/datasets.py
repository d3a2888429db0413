"""Shuffle, split and encode the datasets used for model training."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, rint

from rentlens.ml.encoders import (
    POSITION_COLUMNS,
    OneHot,
    PositionFeatures,
    PrincipalComponents,
    RangeScaler,
)
from rentlens.ml.power import BoxCox, YeoJohnson
from rentlens.ml.stages import fit_and_save, load_stage, save_stage
from rentlens.ml.target_means import TargetMeans, TargetMeansModel
from rentlens.ml.text import DescriptionCleaner, TextEmbedder
from rentlens.operators import profile
from rentlens.operators.sampling import with_shuffle_index, with_split
from rentlens.operators.similarity import filter_nonzero_embeddings
from rentlens.schemas import CATEGORICAL_FEATURES, DISTANCE_FEATURES, NUMERIC_FEATURES
from rentlens.session import checkpoint_dataframe, run_concurrently, make_temp_path
from rentlens.settings import PRICE_LIMIT, SEED
from rentlens.sources.tables import read_input_table, write_table

ROW_KEY = ("row_id",)
STRATUM = "borough"
TEST_SHARE = 0.2
TRAIN_TEST = {"test": TEST_SHARE}
TRAIN_VAL_TEST = {"test": TEST_SHARE, "val": 0.15}
LUXURY_PRICE = 8000
BOX_COX_DIVISOR = 2.0

# Impute a missing station distance with the training maximum, which is 1 after min-max scaling.
_MISSING_SCALED_DISTANCE = "1D"


def load_modelling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the past listings priced below `PRICE_LIMIT`, excluding the long tail of prices."""
    return read_input_table(spark, tables_dir, "past_listings").filter(
        col("price") < PRICE_LIMIT
    )


def split_with_embeddings(
    rows: DataFrame,
    embeddings_df: DataFrame,
    holdout_fractions: Mapping[str, float],
    seed: int = SEED,
) -> DataFrame:
    """Inner join the rows to their non-zero `embedding` and assign each a `split`."""
    return with_split(
        checkpoint_dataframe(
            rows.join(filter_nonzero_embeddings(embeddings_df), "row_id")
        ),
        ROW_KEY,
        STRATUM,
        holdout_fractions,
        seed,
    )


def write_split(
    rows: DataFrame,
    key_cols: tuple[str, ...],
    train_path: str,
    test_path: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    **note: str,
) -> list[DataFrame]:
    """Write a train/test split stratified by borough, and return both tables as read back from storage."""
    split_df = with_split(rows, key_cols, STRATUM, {"test": test_fraction}, seed)

    def make_write_task(split_name: str, path: str):
        return lambda: write_table(
            split_df.filter(col("split") == split_name).drop("split"), path, **note
        )

    return run_concurrently(
        rows.sparkSession,
        [make_write_task("train", train_path), make_write_task("test", test_path)],
    )


def fit_design_encoder(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that adds `features` and `target`. Its last stage can invert the target transform.

    The feature vector holds the position features, the principal components of the embedding, the one-hot
    encoded categories and the scaled distances. The luxury flag is excluded because it would leak the target.
    """
    estimators = [
        PrincipalComponents(inputCol="embedding", outputCol="text_scores"),
        OneHot(
            inputCols=list(CATEGORICAL_FEATURES), outputCol="indicators", dense=True
        ),
        RangeScaler(inputCols=list(DISTANCE_FEATURES)),
        YeoJohnson(inputCol="price", outputCol="target"),
    ]
    pca_model, one_hot_model, scaler_model, target_transformer = run_concurrently(
        train_df.sparkSession,
        [partial(estimator.fit, train_df) for estimator in estimators],
    )
    distances_sql = ", ".join(
        f"coalesce({col_name}, {_MISSING_SCALED_DISTANCE})"
        for col_name in DISTANCE_FEATURES
    )
    features_sql = f"concat(array({', '.join(POSITION_COLUMNS)}), text_scores, indicators, array({distances_sql}))"
    assembler = SQLTransformer(
        statement=f"SELECT *, {features_sql} AS features FROM __THIS__"
    )
    return PipelineModel(
        [
            PositionFeatures(),
            pca_model,
            one_hot_model,
            scaler_model,
            assembler,
            target_transformer,
        ]
    )


def fit_text_design_encoder(
    train_df: DataFrame, embedder: TextEmbedder
) -> PipelineModel:
    """Like `fit_design_encoder`, for rows that have a raw `description` instead of an embedding."""
    null_filler = SQLTransformer(
        statement="SELECT *, coalesce(description, '') AS text FROM __THIS__"
    )
    text_pipeline = PipelineModel(
        [null_filler, DescriptionCleaner(inputCol="text"), embedder]
    )
    return PipelineModel(
        [
            *text_pipeline.stages,
            *fit_design_encoder(text_pipeline.transform(train_df)).stages,
        ]
    )


def design_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the modelling rows that have a stored embedding, with their features and train/val/test `split`."""
    features_df = load_modelling_rows(spark, tables_dir).select(
        "row_id", "price", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
    return split_with_embeddings(
        features_df,
        read_input_table(spark, tables_dir, "description_vectors"),
        TRAIN_VAL_TEST,
    )


def encode_design_matrix(
    rows: DataFrame, encoder_path: str
) -> tuple[DataFrame, PipelineModel]:
    """Fit the encoder on the training split and save it. Return the encoded rows of all splits and the encoder."""
    return _save_and_apply_encoder(
        fit_design_encoder(rows.filter("split = 'train'")), rows, encoder_path
    )


def encode_text_design_matrix(
    rows: DataFrame, embedder: TextEmbedder, encoder_path: str
) -> tuple[DataFrame, PipelineModel]:
    """Like `encode_design_matrix`, for rows that have a raw `description` instead of an embedding."""
    return _save_and_apply_encoder(
        fit_text_design_encoder(rows.filter("split = 'train'"), embedder),
        rows,
        encoder_path,
    )


def _save_and_apply_encoder(
    fitted_encoder: PipelineModel, rows: DataFrame, path: str
) -> tuple[DataFrame, PipelineModel]:
    save_stage(rows.sparkSession, fitted_encoder, path)
    loaded_encoder = load_stage(rows.sparkSession, PipelineModel, path)
    return (
        loaded_encoder.transform(rows).select(
            "row_id", "split", "price", "features", "target"
        ),
        loaded_encoder,
    )


def shuffle_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the past listings in a reproducible random order, to remove any bias from the scrape order."""
    shuffled_df = with_shuffle_index(
        read_input_table(spark, tables_dir, "past_listings"), ROW_KEY, SEED
    )
    written_df = write_table(shuffled_df, make_temp_path(spark, "shuffled"))
    return written_df.select("row_id", "id", "borough", "price", "shuffle_index")


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the modelling rows 80/20, stratified by borough, and write the training and test sets."""
    output_dir = make_temp_path(spark, "split")
    train_df, test_df = write_split(
        load_modelling_rows(spark, tables_dir),
        ROW_KEY,
        f"{output_dir}/train",
        f"{output_dir}/test",
    )
    return union_train_test(train_df, test_df).select("row_id", "borough", "split")


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sets, labelling each row with a `split` column."""
    return train_df.withColumn("split", lit("train")).unionByName(
        test_df.withColumn("split", lit("test"))
    )


def split_train_val_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the modelling rows 68/12/20 into training, validation and test sets, stratified by borough."""
    listings_df = load_modelling_rows(spark, tables_dir).select("row_id", "borough")
    return with_split(listings_df, ROW_KEY, STRATUM, TRAIN_VAL_TEST, SEED)


def position_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive centred coordinates, a cyclic encoding of the bearing, and the luxury flag."""
    features_df = PositionFeatures().transform(
        read_input_table(spark, tables_dir, "past_listings")
    )
    return features_df.select(
        "row_id",
        *POSITION_COLUMNS,
        (col("price") > LUXURY_PRICE).cast("int").alias("is_luxury"),
    )


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot encode the categorical features, dropping the first level of each."""
    listings_df = read_input_table(spark, tables_dir, "past_listings")
    model = fit_and_save(
        OneHot(inputCols=list(CATEGORICAL_FEATURES), outputCol="ones"), listings_df
    )
    return model.transform(listings_df).select(
        "row_id", lit(model.width).alias("width"), "ones"
    )


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scale the four distance features to [0, 1]."""
    distances_df = read_input_table(spark, tables_dir, "past_listings").select(
        "row_id", *DISTANCE_FEATURES
    )
    return fit_and_save(
        RangeScaler(inputCols=list(DISTANCE_FEATURES)), distances_df
    ).transform(distances_df)


def _round_trip_transform(estimator: YeoJohnson | BoxCox, rows: DataFrame) -> DataFrame:
    model = fit_and_save(estimator, rows)
    restored_col = (
        rint(model.inverse(col("transformed"))).cast("bigint").alias("restored")
    )
    exponent_col = lit(model["exponent"]).alias("exponent")
    return model.transform(rows).select(
        "row_id", "price", exponent_col, "transformed", restored_col
    )


def yeo_johnson_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a Yeo-Johnson transform to the rents, standardize the result, and invert it."""
    return _round_trip_transform(
        YeoJohnson(inputCol="price", outputCol="transformed"),
        load_modelling_rows(spark, tables_dir),
    )


def box_cox_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a Box-Cox transform to the positive rents, halve the result, and invert it."""
    estimator = BoxCox(
        inputCol="price", outputCol="transformed", divisor=BOX_COX_DIVISOR
    )
    return _round_trip_transform(
        estimator, load_modelling_rows(spark, tables_dir).filter("price > 0")
    )


def target_density_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the density of the transformed rent per split, to check that the three distributions are similar."""
    listings_df = load_modelling_rows(spark, tables_dir).select(
        "row_id", "borough", "price"
    )
    split_df = with_split(listings_df, ROW_KEY, STRATUM, TRAIN_VAL_TEST, SEED)
    model = YeoJohnson(inputCol="price", outputCol="target").fit(
        split_df.filter("split = 'train'")
    )
    return profile.density_curves(model.transform(split_df), "split", "target")


def build_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode position, text, categories and distances into one vector per row, fitting on the training split only."""
    return encode_design_matrix(
        design_rows(spark, tables_dir), make_temp_path(spark, "design-encoder")
    )[0]


def build_design_matrix_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all modelling rows with one saved encoder that also cleans and embeds their raw descriptions."""
    split_df = with_split(
        load_modelling_rows(spark, tables_dir), ROW_KEY, STRATUM, TRAIN_VAL_TEST, SEED
    )
    return encode_text_design_matrix(
        split_df, TextEmbedder(), make_temp_path(spark, "design-encoder")
    )[0]


def encode_categories_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target-encode the categories and exact location by mean rent, excluding each row's own price to avoid leakage."""
    # Adding zero normalizes -0.0 to 0.0, so both produce the same site key.
    site_col = concat_ws(" ", col("latitude") + 0.0, col("longitude") + 0.0).alias(
        "site"
    )
    listings_df = load_modelling_rows(spark, tables_dir).select(
        "row_id", "price", *CATEGORICAL_FEATURES, site_col
    )
    listings_df = with_split(listings_df, ROW_KEY, STRATUM, TRAIN_TEST, SEED)
    categorical_cols = [*CATEGORICAL_FEATURES, "site"]
    target_encoder = TargetMeans(
        inputCols=categorical_cols,
        outputCols=[f"{col_name}_rent" for col_name in categorical_cols],
        labelCol="price",
    )
    train_df = listings_df.filter("split = 'train'")
    model_path = make_temp_path(spark, "category-rents")
    save_stage(spark, target_encoder.fit(train_df), model_path)
    loaded_model = load_stage(spark, TargetMeansModel, model_path)
    encoded_test_df = loaded_model.transform(
        listings_df.filter("split = 'test'")
    ).withColumn("prior", lit(loaded_model["prior"]).cast("double"))
    encoded_df = target_encoder.encode_in_order(train_df, ROW_KEY, SEED).unionByName(
        encoded_test_df, allowMissingColumns=True
    )
    return encoded_df.select(
        "row_id", "split", "place", "price", "prior", *target_encoder["outputCols"]
    )
