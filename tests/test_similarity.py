"""Tests for similarity searches and decompositions, checked against dense NumPy computations."""

import math
import re
import time
from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.operators import similarity
from rentlens.operators.lookups import create_local_table
from rentlens.operators.matrices import to_list_array
from rentlens.operators.similarity import DistinctVectors
from rentlens.operators.vector_tiles import Vectors, write_blocks
from rentlens.plans import neighbours, neighbours_sql
from rentlens.session import run_concurrently
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    load_embeddings,
    collect_sorted_tuples,
)


def _table(spark, vectors):
    return create_local_table(
        spark, enumerate(vectors), "row_id bigint, embedding array<float>"
    )


def _compute_cosine_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.fixture(scope="module")
def crowd():
    """Skewed vectors: over a third are duplicates, and some are scalar multiples of each other."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 8)).astype(np.float32)
    multiples = [base[1] * 2.0**power for power in range(1, 9)]
    return rng.permutation(
        np.vstack([base, np.tile(base[0], (300, 1)), multiples])
    ).astype(np.float64)


@pytest.fixture(scope="module")
def distinct(spark, crowd):
    return DistinctVectors.of(_table(spark, [*crowd.tolist(), None, [0.0] * 8]))


def test_similar_pairs_match_brute_force(crowd, distinct):
    actual = similarity.find_similar_pairs(
        distinct, distinct.complete_tiling(100), 0.75
    ).toPandas()
    actual = actual.sort_values(["row_id_a", "row_id_b"])
    idx_a, idx_b = np.nonzero(np.triu(_compute_cosine_matrix(crowd) > 0.75, 1))
    assert distinct.count == 408
    assert (actual.row_id_a.tolist(), actual.row_id_b.tolist()) == (
        idx_a.tolist(),
        idx_b.tolist(),
    )
    np.testing.assert_allclose(
        actual.similarity, _compute_cosine_matrix(crowd)[idx_a, idx_b]
    )


def test_neighbour_counts_match_brute_force(crowd, distinct):
    counts_df = similarity.neighbour_counts(
        distinct, distinct.complete_tiling(100), [-0.2, 0.9]
    )
    expected = np.column_stack(
        [
            (_compute_cosine_matrix(crowd) > threshold).sum(axis=1)
            for threshold in (-0.2, 0.9)
        ]
    )
    assert collect_sorted_tuples(counts_df) == list(enumerate(expected.tolist()))


def test_nearest_neighbours_match_brute_force_with_ties_broken_by_lowest_id(
    crowd, distinct
):
    cosines = _compute_cosine_matrix(crowd).round(10) - 9 * np.eye(len(crowd))
    expected = np.argsort(-cosines, axis=1, kind="stable")[:, :4]
    actual = collect_sorted_tuples(
        similarity.find_nearest_neighbours(distinct, distinct.complete_tiling(100), 4)
    )
    assert [row[2] for row in actual] == expected.ravel().tolist()


def test_farthest_rows_match_brute_force_with_ties_broken_by_lowest_id(crowd, distinct):
    expected = np.argsort(
        _compute_cosine_matrix(crowd).round(10) + 9 * np.eye(len(crowd)),
        axis=1,
        kind="stable",
    )[:, :4]
    actual = collect_sorted_tuples(
        similarity.find_farthest_rows(distinct, distinct.complete_tiling(100), 4)
    )
    assert [row[2] for row in actual] == expected.ravel().tolist()


def test_exact_tiling_avoids_vector_shuffle_and_salts_hot_vectors(distinct):
    plan = get_physical_plan(
        similarity.neighbour_counts(distinct, distinct.complete_tiling(20), [0.9])
    )
    assert re.search(r"MapInArrow.*\n.*Range \(0, 231,", plan)
    assert (
        distinct.rows.groupBy("vector_id", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 256
    )


def test_pruning_skips_most_dot_products_without_losing_pairs(spark, large_tables):
    ids, vectors = load_embeddings(large_tables)
    actual = collect_sorted_tuples(
        neighbours.similar_description_pairs(spark, large_tables),
        "row_id_a",
        "row_id_b",
    )
    assert actual == list(
        map(tuple, ids[np.argwhere(np.triu(_compute_cosine_matrix(vectors) > 0.75, 1))])
    )
    gains = (
        neighbours.similarity_pruning_gains(spark, large_tables)
        .where("threshold_percent = 75")
        .first()
    )
    assert gains.spared_share > 0.6 and gains.multiplied < gains.pairs / 500


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_exact_searches_match_sql_with_more_blocks_than_vectors(spark, tmp_path, size):
    vectors = (
        1
        + np.random.default_rng(size).normal(size=(size, 384))
        * np.linspace(0.2, 1, size)[:, None]
    )
    _table(spark, [*vectors.tolist(), None]).write.parquet(
        f"{tmp_path}/description_vectors.parquet"
    )

    def check_query(query_name: str) -> None:
        result_df = getattr(neighbours, query_name)(spark, str(tmp_path))
        assert_matches_sql(
            result_df,
            connect_duckdb(str(tmp_path)),
            getattr(neighbours_sql, query_name.upper()),
        )

    query_names = """strided_similarity_sample nearest_descriptions farthest_descriptions neighbour_counts
        neighbour_count_boxplots similar_description_pairs similar_description_groups"""
    run_concurrently(
        spark, [partial(check_query, query_name) for query_name in query_names.split()]
    )


def test_moments_handle_zero_variance_and_no_valid_vectors(spark):
    assert similarity.similarity_moments(_table(spark, [[1.0, 2.0], [2.0, 4.0]])) == (
        2,
        pytest.approx(1),
        0.0,
    )
    assert similarity.similarity_moments(_table(spark, [None, [0.0, 0.0]])) == (
        0,
        None,
        None,
    )


def test_approximate_pairs_have_no_false_positives_and_high_recall(spark, large_tables):
    ids, vectors = load_embeddings(large_tables)
    cosines = _compute_cosine_matrix(vectors)
    actual = neighbours.similar_pairs_approx(spark, large_tables).toPandas()
    idx_a = np.searchsorted(ids, actual.row_id_a)
    idx_b = np.searchsorted(ids, actual.row_id_b)
    np.testing.assert_allclose(actual.similarity, cosines[idx_a, idx_b], atol=1e-9)
    pairs = set(zip(idx_a, idx_b, strict=True))
    true_pairs = set(map(tuple, np.argwhere(np.triu(cosines > 0.75, 1))))
    duplicate_pairs = {
        (a, b) for a, b in true_pairs if np.array_equal(vectors[a], vectors[b])
    }
    assert len(pairs) == len(actual) and duplicate_pairs <= pairs <= true_pairs
    assert len(pairs - duplicate_pairs) >= 0.9 * len(true_pairs - duplicate_pairs)


def test_approximate_counts_are_tight_lower_bounds(spark, large_tables):
    cosines = _compute_cosine_matrix(load_embeddings(large_tables)[1])
    exact = np.column_stack(
        [(cosines > threshold).sum(axis=1) for threshold in (0.6, 0.65, 0.7, 0.75)]
    )
    actual = np.array(
        collect_sorted_tuples(neighbours.neighbour_counts_approx(spark, large_tables))
    )[:, 1:]
    assert (
        (actual >= 1).all()
        and (actual <= exact).all()
        and (actual.sum(axis=0) >= 0.95 * exact.sum(axis=0)).all()
    )


def test_approximate_neighbours_have_high_recall(spark, large_tables):
    ids, vectors = load_embeddings(large_tables)
    cosines = _compute_cosine_matrix(vectors) - 9 * np.eye(len(ids))
    top_k = -np.sort(-cosines, axis=1)[:, :10]
    actual = (
        neighbours.nearest_descriptions_approx(spark, large_tables)
        .toPandas()
        .sort_values(["row_id", "place"])
    )
    similarities = actual.similarity.to_numpy().reshape(len(ids), 10)
    neighbour_idx = np.searchsorted(ids, actual.neighbour_row_id).reshape(len(ids), 10)
    np.testing.assert_allclose(
        similarities, np.take_along_axis(cosines, neighbour_idx, axis=1), atol=1e-9
    )
    assert (
        not actual.duplicated(["row_id", "neighbour_row_id"]).any()
        and (np.diff(similarities) < 1e-11).all()
    )
    assert (
        np.mean(similarities >= top_k[:, [-1]] - 1e-6) >= 0.9
        and similarities.mean() >= 0.97 * top_k.mean()
    )


def test_tail_curve_matches_normal_distribution_fitted_to_cosines(spark, tables):
    cosines = _compute_cosine_matrix(load_embeddings(tables)[1])
    expected = [
        math.erfc((step / 100 - cosines.mean()) / cosines.std() / math.sqrt(2)) / 2
        for step in range(1, 101)
    ]
    actual = [
        fraction
        for _, _, fraction in collect_sorted_tuples(
            neighbours.similarity_tail_curve(spark, tables)
        )
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_variance_curve_matches_dense_svd(spark, tables):
    _, vectors = load_embeddings(tables)
    variance_ratios = (vectors @ np.linalg.svd(vectors).Vh.T).var(axis=0) / vectors.var(
        axis=0
    ).sum()
    expected = np.column_stack(
        [np.arange(1, 385), variance_ratios, variance_ratios.cumsum()]
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(neighbours.svd_variance_curve(spark, tables)),
        expected,
        atol=1e-9,
    )


def test_principal_components_match_dense_svd(spark, tables):
    ids, vectors = load_embeddings(tables)
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    num_components = (
        np.argmax(np.cumsum(singular_values**2) > 0.95 * np.sum(singular_values**2)) + 1
    )
    actual = neighbours.pca_by_variance(spark, tables).toPandas().sort_values("row_id")
    scores = np.stack(actual.scores)
    assert actual.row_id.tolist() == ids.tolist() and set(actual.components) == {
        num_components
    }
    np.testing.assert_allclose(
        np.abs(scores), np.abs(u * singular_values)[:, :num_components], atol=1e-8
    )
    np.testing.assert_allclose(actual.score_length, np.linalg.norm(scores, axis=1))
    assert len(np.unique(scores, axis=0)) == len(np.unique(vectors, axis=0))


def test_exact_nearest_search_prunes_candidates_by_lower_bound(distinct, monkeypatch):
    monkeypatch.setattr(
        similarity, "leading_rows", lambda _, matches_df, __: matches_df
    )
    tiling = distinct.complete_tiling(32)
    assert (
        similarity.find_nearest_neighbours(distinct, tiling, 4).count()
        < 3 * len(tiling.blocks) * distinct.count
    )


@pytest.fixture(scope="module")
def near_copies():
    """Groups of near-duplicate vectors whose cosine similarities are indistinguishable in float32."""
    rng = np.random.default_rng(10)
    perturbed = np.repeat(rng.normal(size=(600, 16)), 6, axis=0) + rng.normal(
        0, 1e-4, (3600, 16)
    )
    return perturbed.astype(np.float32).astype(np.float64)


def test_nearest_search_is_exact_for_near_duplicates(spark, near_copies):
    vectors = DistinctVectors.of(_table(spark, near_copies.tolist()))
    actual = [
        row[3]
        for row in collect_sorted_tuples(
            similarity.find_nearest_neighbours(vectors, vectors.complete_tiling(), 1)
        )
    ]
    np.testing.assert_allclose(
        actual,
        (_compute_cosine_matrix(near_copies) - 9 * np.eye(3600)).max(axis=1),
        rtol=0,
        atol=5e-12,
    )


def test_exact_farthest_search_prunes_candidates_by_lower_bound(distinct, monkeypatch):
    captured_dfs = []
    leading_rows = similarity.leading_rows
    tiling = distinct.complete_tiling(32)
    monkeypatch.setattr(
        similarity,
        "leading_rows",
        lambda *args: captured_dfs.append(args[1]) or leading_rows(*args),
    )
    similarity.find_farthest_rows(distinct, tiling, 4)
    assert captured_dfs[0].count() < 3 * len(tiling.blocks) * distinct.count


def test_farthest_search_is_exact_for_near_duplicates(spark, near_copies):
    vectors = DistinctVectors.of(_table(spark, near_copies.tolist()))
    actual = [
        row[3]
        for row in collect_sorted_tuples(
            similarity.find_farthest_rows(vectors, vectors.complete_tiling(), 1)
        )
    ]
    np.testing.assert_allclose(
        actual, 1 - _compute_cosine_matrix(near_copies).min(axis=1), rtol=0, atol=5e-12
    )


@pytest.fixture(scope="module")
def crowded_corner():
    """Vectors for one side of a tile spanning several patches, with the first 400 tightly clustered."""
    vectors = np.random.default_rng(11).normal(size=(4200, 16))
    vectors[:400] += 9
    return Vectors(
        pa.table(
            {
                "vector_id": np.arange(4200),
                "copies": [1] * 4200,
                "embedding": to_list_array(vectors),
            }
        )
    )


def _get_shuffle_file_sizes(spark) -> dict[Path, int]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for file in (
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def _measure_leftover_shuffle_ratio(spark, write_fn) -> float:
    """Return the size of the shuffle files left by `write_fn` as a fraction of the input vectors' size."""
    embedding_expr = (
        "transform(sequence(1, 512), at -> float(hash(id, at))) AS embedding"
    )
    df = spark.range(1000).selectExpr("id AS row_id", embedding_expr)
    existing_files = _get_shuffle_file_sizes(spark)
    write_fn(df)
    # Spark removes shuffle files asynchronously.
    time.sleep(1)
    return sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    ) / (1000 * 512 * 4)


def test_deduplicating_vectors_cleans_up_shuffle_files(spark):
    assert _measure_leftover_shuffle_ratio(spark, DistinctVectors.of) < 0.25


def test_writing_blocks_cleans_up_shuffle_files(spark):
    assert (
        _measure_leftover_shuffle_ratio(
            spark, lambda df: write_blocks(df.repartition(4, "row_id"))
        )
        == 0
    )
