"""Tests for product quantization and the GNAT search tree, checked against brute-force search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rentlens.llm import queries
from rentlens.llm.gnat import Gnat
from rentlens.llm.quantization import ProductQuantizer, fit_quantizer
from rentlens.operators.lookups import create_local_table
from rentlens.sources.tables import read_input_table
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns


def _table(spark, rows):
    return create_local_table(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )


def _compute_squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


def expected_codes(rows) -> list[tuple]:
    valid_rows = sorted(
        tuple(row)
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    )
    fixed_point_vectors = np.array(
        [[math.floor(4096 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    codebooks, distances = [], []
    for subvectors in np.split(fixed_point_vectors, 8, axis=1):
        codebook = subvectors[:16].copy()
        for _ in range(6):
            assignments = _compute_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for entry in set(assignments):
                codebook[entry] = (
                    subvectors[assignments == entry].sum(axis=0)
                    // (assignments == entry).sum()
                )
        codebooks += codebook.ravel().tolist()
        distances.append(_compute_squared_distances(subvectors, codebook))
    codes = np.argmin(distances, axis=2).T.tolist()
    errors = np.min(distances, axis=2).sum(axis=0).tolist()
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors, strict=True):
        error_by_label[label] += error
    encoded_rows = zip(valid_rows, codes, errors, strict=True)
    return to_sorted_tuples(
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    )


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.integers(1, 80),
    st.integers(1, 4),
    st.integers(2, 6),
    st.sampled_from([1, 7, 10**8]),
    st.integers(0, 99),
)
def test_gnat_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    num_entries, dim, degree, spacing, seed
):
    rng = np.random.default_rng(seed)
    points, query_points = (
        rng.integers(-3, 4, (count, dim)) * spacing for count in (num_entries, 200)
    )
    query_points[::2] += rng.integers(-1, 2, query_points[::2].shape)
    result = Gnat.of(points, degree).nearest(query_points)
    assert (
        result.entries.tolist()
        == _compute_squared_distances(query_points, points).argmin(axis=1).tolist()
    )
    assert (
        result.squared_distances.tolist()
        == _compute_squared_distances(query_points, points).min(axis=1).tolist()
    )


def test_gnat_prunes_most_of_large_codebook():
    rng = np.random.default_rng(1)
    result = Gnat.of(rng.integers(0, 4096, (256, 2))).nearest(
        rng.integers(0, 4096, (1000, 2))
    )
    assert result.comparisons < 0.2 * 256 * 1000


def test_input_embedding_codes_match_brute_force(spark, tables):
    rows = read_input_table(spark, tables, "embeddings").collect()
    assert to_sorted_tuples(queries.vector_codes(spark, tables)) == expected_codes(rows)


@pytest.mark.parametrize("count", [1, 5, 90])
def test_drops_invalid_vectors_and_keeps_duplicates_and_null_labels(
    spark, tmp_path, count
):
    vectors = (
        np.random.default_rng(2).normal(size=(count, 16)).astype(np.float32).tolist()
    )
    rows = [(10 + i, vectors[i if i % 3 else 0], i % 4 or None) for i in range(count)]
    rows += [
        rows[-1],
        (0, None, 1),
        *[
            (1, [invalid] + [0.0] * 15, 1)
            for invalid in (None, math.nan, math.inf, -math.inf)
        ],
    ]
    df = with_conflicting_columns(
        _table(spark, rows).withColumnRenamed("label", "own"), "code", "error", "key"
    )
    df.drop("label").withColumnRenamed("own", "label").repartition(5).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_sorted_tuples(
        queries.vector_codes(spark, str(tmp_path))
    ) == expected_codes(rows)


def test_returns_no_codes_without_valid_vectors(spark, tmp_path):
    _table(spark, [(1, None, 1)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []


def test_round_trip_pads_short_vectors_and_clips_extreme_values(spark):
    df = _table(
        spark, [(None, [0.5, -0.25, 1.0], 0), (1, [], 1), (2, [3e38, -3e38], 2)]
    )
    quantizer = fit_quantizer(df, parts=2)
    encoded_df = quantizer.encode(with_conflicting_columns(df, "code"))
    assert [(row.code, row.error, row._result) for row in encoded_df.collect()] == [
        (code, 0, "own _result") for code in (b"\2\2", b"\0\0", b"\1\0")
    ]
    regular, empty, extreme = (
        row.embedding for row in quantizer.decode(encoded_df).collect()
    )
    np.testing.assert_allclose(
        [regular, empty], [[0.5, -0.25, 1, 0], [0] * 4], atol=1 / 4096
    )
    assert extreme[0] > 100_000 and extreme[1] < -100_000


@pytest.mark.parametrize("count", [0, 300])
def test_reloaded_quantizer_decodes_codes_and_rejects_checksum_mismatch(
    spark, tmp_path, count
):
    vectors = (
        np.random.default_rng(3).normal(size=(count, 4)).astype(np.float32).tolist()
    )
    df = _table(spark, [(i, vector, 0) for i, vector in enumerate(vectors)])
    path = str(tmp_path)
    quantizer = fit_quantizer(df, parts=4, entries=256, rounds=1)
    quantizer.save(spark, path)
    decoded = (
        ProductQuantizer.load(spark, path, quantizer.sha256())
        .decode(quantizer.encode(df), "restored")
        .collect()
    )
    errors = [
        np.abs(np.subtract(row.restored, row.embedding)).mean() for row in decoded
    ]
    assert len(errors) == count and sum(errors) <= 0.01 * count
    with pytest.raises(ValueError, match="not those that made"):
        ProductQuantizer.load(spark, path, "0" * 64)


@pytest.mark.parametrize(
    "codes", [[b"\0", b"\0\0\0"], [b"\0\3"]], ids=["lengths", "entry"]
)
def test_decode_rejects_codes_incompatible_with_codebooks(spark, codes):
    quantizer = ProductQuantizer(np.zeros((2, 3, 1), np.int64), 4096)
    with pytest.raises(PythonException, match="other codebooks"):
        quantizer.decode(
            create_local_table(spark, zip(codes), "code binary").coalesce(1)
        ).collect()
