"""Tests comparing the nearest-neighbour graph with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from rentlens.operators import similarity
from rentlens.operators.matrices import to_list_array, normalize_rows
from rentlens.operators.similarity import DistinctVectors
from rentlens.plans import neighbours
from rentlens.sources.tables import require_current_version
from tests.support import (
    compute_neighbour_recall,
    load_embeddings,
    collect_sorted_tuples,
)


def _table(spark, vectors: np.ndarray):
    arrow_table = pa.table(
        {
            "row_id": np.arange(len(vectors)),
            "embedding": to_list_array(vectors.astype(np.float32)),
        }
    )
    return spark.createDataFrame(arrow_table)


def _create_distinct_vectors(spark, vectors: np.ndarray) -> DistinctVectors:
    return DistinctVectors.of(_table(spark, vectors))


def test_graph_search_has_high_recall(spark, large_tables):
    neighbours_df = neighbours.nearest_descriptions_by_graph(spark, large_tables)
    assert (
        compute_neighbour_recall(neighbours_df, *load_embeddings(large_tables)) >= 0.95
    )


def test_refresh_neighbours_handles_growing_unchanged_shrinking_and_empty_input(
    spark, tmp_path
):
    all_vectors = np.random.default_rng(6).normal(size=(9, 4))
    path = str(tmp_path / "neighbours")
    ran_passes = []
    for vectors in (
        all_vectors[:0],
        all_vectors[:6],
        all_vectors[:6],
        all_vectors[4:],
        all_vectors[:0],
    ):
        actual = collect_sorted_tuples(
            neighbours.refresh_neighbours(_table(spark, vectors), path)
        )
        expected = np.argsort(
            -normalize_rows(vectors) @ normalize_rows(vectors).T, axis=1
        )[:, 1:]
        assert [row[2] for row in actual] == expected.ravel().tolist()
        ran_passes.append(
            bool(require_current_version(spark, f"{path}_graph").note["passes"])
        )
    assert ran_passes == [False, True, False, True, False]
