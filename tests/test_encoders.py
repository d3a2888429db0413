"""Tests for fitted encoders, power transforms and text processing stages."""

import numpy as np
import pytest
from pyspark.sql.functions import udf
from rentlens.operators.lookups import create_local_table
from rentlens.operators.matrices import compute_moments
from rentlens.plans import datasets, descriptions
from rentlens.plans.descriptions_sql import (
    CLEAN_DESCRIPTIONS,
    TEXT_DATASET_WITHOUT_VECTORS,
)
from rentlens.schemas import CATEGORICAL_FEATURES, DISTANCE_FEATURES
from tests.support import assert_matches_sql, records


def _yeo_johnson(x: np.ndarray, exponent: float) -> np.ndarray:
    base = np.abs(x) + 1
    return np.where(
        x >= 0,
        (base**exponent - 1) / exponent,
        (1 - base ** (2 - exponent)) / (2 - exponent),
    )


def _box_cox(x: np.ndarray, exponent: float) -> np.ndarray:
    return (x**exponent - 1) / exponent


def _assert_maximizes_likelihood(
    x: np.ndarray, exponent: float, transform, log_values: np.ndarray
) -> None:
    def log_likelihood(candidate: float) -> float:
        return (candidate - 1) * log_values.sum() - len(x) / 2 * np.log(
            transform(x.astype(np.longdouble), candidate).var()
        )

    assert log_likelihood(exponent) > max(
        log_likelihood(exponent - 1e-4), log_likelihood(exponent + 1e-4)
    )


_RNG = np.random.default_rng(8)


def test_yeo_johnson_price_transform(spark, tables):
    result_pdf = datasets.yeo_johnson_price(spark, tables).toPandas()
    prices, [exponent] = result_pdf.price.to_numpy(float), set(result_pdf.exponent)
    _assert_maximizes_likelihood(prices, exponent, _yeo_johnson, np.log1p(prices))
    unscaled = _yeo_johnson(prices, exponent)
    np.testing.assert_allclose(
        result_pdf.transformed, (unscaled - unscaled.mean()) / unscaled.std(), atol=1e-8
    )
    assert result_pdf.restored.equals(result_pdf.price)


def test_box_cox_price_transform(spark, tables):
    result_pdf = datasets.box_cox_price(spark, tables).toPandas()
    prices, [exponent] = result_pdf.price.to_numpy(float), set(result_pdf.exponent)
    _assert_maximizes_likelihood(prices, exponent, _box_cox, np.log(prices))
    np.testing.assert_allclose(
        result_pdf.transformed, _box_cox(prices, exponent) / 2, rtol=1e-9
    )
    assert result_pdf.restored.equals(result_pdf.price)


def test_target_densities_are_similar_across_splits_and_integrate_to_one(spark, tables):
    curves = (
        datasets.target_density_by_split(spark, tables)
        .toPandas()
        .sort_values("point_no")
        .groupby("split")
    )
    assert set(curves.groups) == {"train", "val", "test"}
    for _, curve in curves:
        assert np.trapezoid(curve.density, curve.target) == pytest.approx(1, abs=0.01)
        assert np.trapezoid(
            curve.density * curve.target, curve.target
        ) == pytest.approx(0, abs=0.3)


def test_design_matrix_is_fitted_on_training_rows_only(spark, tables, duck):
    input_pdf = (
        duck.sql("FROM past_listings JOIN description_vectors USING (row_id)")
        .df()
        .drop(columns="price")
    )
    pdf = (
        datasets.build_design_matrix(spark, tables)
        .toPandas()
        .merge(input_pdf, on="row_id")
    )
    features = np.stack(pdf.features)
    is_train = (pdf.split == "train").to_numpy()
    train_pdf = pdf[is_train]
    assert np.isfinite(features).all()
    assert (train_pdf.target.mean(), train_pdf.target.var(ddof=0)) == pytest.approx(
        (0, 1), abs=1e-9
    )

    angle = pdf.angle_from_center
    position_features = [
        angle,
        (pdf.latitude - 51.5072) / 0.18,
        (pdf.longitude + 0.1276) / 0.35,
        np.sin(angle),
        np.cos(angle),
    ]
    trailing_features = []
    for name in CATEGORICAL_FEATURES:
        indicators = [
            pdf[name] == level for level in sorted(train_pdf[name].dropna().unique())
        ]
        trailing_features += (
            indicators + [pdf[name].isna()] * train_pdf[name].hasnans
        )[1:]
    trailing_features += [
        ((pdf[name] - train_pdf[name].min()) / np.ptp(train_pdf[name].dropna())).fillna(
            1
        )
        for name in DISTANCE_FEATURES
    ]
    np.testing.assert_allclose(
        features[:, :5], np.column_stack(position_features), atol=1e-12
    )
    np.testing.assert_allclose(
        features[:, -len(trailing_features) :],
        np.column_stack(trailing_features).astype(float),
        atol=1e-12,
    )
    np.testing.assert_allclose(
        features[is_train, 5 : -len(trailing_features)].mean(axis=0), 0, atol=1e-9
    )


def _create_descriptions_df(spark, *texts):
    return create_local_table(
        spark, enumerate(texts), "id bigint, description string"
    ).coalesce(1)


def _build_onnx_lookup_model(vectors: np.ndarray) -> bytes:
    """Build an ONNX model that maps each token ID to its row in `vectors`, encoded directly as protobuf fields."""

    def encode_field(field_number: int, *parts: bytes | int) -> bytes:
        if isinstance(parts[0], int):
            return b"".join(bytes([field_number << 3, value]) for value in parts)
        size = sum(map(len, parts))
        return bytes([field_number << 3 | 2, size & 127 | 128, size >> 7]) + b"".join(
            parts
        )

    def encode_value_info(field_number: int, name: bytes, element_type: int) -> bytes:
        return encode_field(
            field_number,
            encode_field(1, name),
            encode_field(2, encode_field(1, encode_field(1, element_type))),
        )

    node = encode_field(
        1,
        encode_field(1, b"table"),
        encode_field(1, b"input_ids"),
        encode_field(2, b"vectors"),
        encode_field(4, b"Gather"),
    )
    initializer = encode_field(
        5,
        encode_field(1, *vectors.shape),
        encode_field(2, 1),
        encode_field(8, b"table"),
        encode_field(9, vectors.tobytes()),
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"lookup"),
        initializer,
        encode_value_info(11, b"input_ids", 7),
        encode_value_info(12, b"vectors", 1),
    )
    return encode_field(1, 8) + graph + encode_field(8, encode_field(2, 13))


def _assert_embeddings_consistent(df) -> None:
    vectors_by_text = {}
    for row in records(df.select("clean_description", "embedding")):
        text, vector = row.values()
        assert vectors_by_text.setdefault(text, vector) == vector and (
            text is None
        ) == (vector is None)
        if text and any(
            character.isascii() and character.isalnum() for character in text
        ):
            assert len(vector) == 384 and np.linalg.norm(vector) == pytest.approx(
                1, abs=1e-5
            )


def test_every_cleaned_description_is_embedded(spark, tables, duck):
    embedded_df = descriptions.embed_descriptions(spark, tables)
    assert_matches_sql(embedded_df.drop("embedding"), duck, CLEAN_DESCRIPTIONS)
    _assert_embeddings_consistent(embedded_df)


def test_text_dataset(spark, tables, duck):
    dataset_df = descriptions.build_text_dataset(spark, tables)
    assert_matches_sql(dataset_df.drop("embedding"), duck, TEXT_DATASET_WITHOUT_VECTORS)
    _assert_embeddings_consistent(dataset_df)
    row_indices = dataset_df.select("row_index").toPandas().row_index
    assert abs(row_indices.autocorr()) < 0.15


def test_compute_moments_evaluates_each_vector_once_and_skips_nulls(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("array<double>")
    def make_vector(row_id):
        call_count.add(1)
        return [float(row_id), 1.0] if row_id >= 15 else None

    moments = compute_moments(
        spark.range(30, numPartitions=3).select(make_vector("id").alias("vector")),
        "vector",
    )
    assert (moments.count, moments.mean.tolist(), call_count.value) == (15, [22, 1], 30)
    assert (
        compute_moments(
            spark.range(5).select(make_vector("id").alias("vector")), "vector"
        ).count
        == 0
    )
