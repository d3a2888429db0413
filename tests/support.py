"""Shared assertion helpers and test data builders."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.lookups import create_local_table
from rentlens.operators.matrices import normalize_rows
from rentlens.schemas import POLYGONS_TYPE, SIGHTING_SCHEMA


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def load_embeddings(tables_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return row ids and description embeddings, skipping null, empty and zero vectors."""
    rows = (
        connect_duckdb(tables_dir)
        .sql("SELECT * FROM description_vectors ORDER BY row_id")
        .fetchall()
    )
    ids, vectors = zip(
        *[(row_id, vector) for row_id, vector in rows if vector and any(vector)],
        strict=True,
    )
    return np.array(ids), np.array(vectors)


def compute_neighbour_recall(
    neighbours_df: DataFrame, ids: np.ndarray, vectors: np.ndarray
) -> float:
    """Verify the reported similarities and return recall@10, counting ties with the true tenth neighbour as hits."""
    rows = neighbours_df.toPandas().sort_values(["row_id", "place"])
    unit_vectors = normalize_rows(vectors)
    assert (
        rows.row_id.tolist() == np.repeat(ids, 10).tolist()
        and rows.row_id.ne(rows.neighbour_row_id).all()
    )
    assert not rows.duplicated(["row_id", "neighbour_row_id"]).any()
    similarities = rows.similarity.to_numpy().reshape(-1, 10)
    neighbour_indices = np.searchsorted(ids, rows.neighbour_row_id)
    exact_similarities = np.einsum(
        "ik,ijk->ij", unit_vectors, unit_vectors[neighbour_indices.reshape(-1, 10)]
    )
    np.testing.assert_allclose(similarities, exact_similarities, atol=1e-6)
    thresholds = [
        np.partition(batch @ unit_vectors.T, -11, axis=1)[:, [-11]]
        for batch in np.array_split(unit_vectors, 20)
    ]
    return np.mean(similarities >= np.concatenate(thresholds) - 1e-6)


def is_close(left, right, tolerance: float = 1e-9) -> bool:
    """Compare nested values for equality, with a tolerance for floats."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1.5 * tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and is_close(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    return type(left) is type(right) and left == right


def _sort_records(records: list[dict]) -> list[dict]:
    def sort_key(record: dict) -> str:
        return repr(
            [
                value
                for value in record.values()
                if not isinstance(value, float | list | dict)
            ]
        )

    return sorted(records, key=sort_key)


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_records(actual), _sort_records(expected), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not is_close(actual_row[name], value)
        }
        assert not mismatches, mismatches


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    assert_same_records(records(df), connection.sql(sql).to_arrow_table().to_pylist())


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return [
        tuple(row)
        for row in df.select(*columns or "*").orderBy(*columns or df.columns).collect()
    ]


def r_squared(
    df: pd.DataFrame, actual_col: str = "price", predicted_col: str = "predicted"
) -> float:
    return 1 - ((df[actual_col] - df[predicted_col]) ** 2).mean(skipna=False) / df[
        actual_col
    ].var(ddof=0)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_sighting(
    id: int | None, file: str = "a.json", pos: int = 0, **overrides
) -> dict:
    """Build a synthetic sighting that passes every cleaning rule unless `overrides` make it invalid."""
    return {
        "id": id,
        "batch_file": file,
        "batch_pos": pos,
        "price": "£1,500 pcm",
        "bedrooms": 2.0,
        "bathrooms": 1.0,
        "property_type": "Flat",
        "listing_update_date": "2024-03-01T10:00:00Z",
        "coordinates": {"latitude": 51.5, "longitude": -0.1},
        "nearest_stations": [
            {"name": "Mill Halt", "distance": 0.5, "types": ["NATIONAL_TRAIN"]}
        ],
        **overrides,
    }


def sightings(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_table(
        spark,
        [[row.get(name) for name in SIGHTING_SCHEMA.names] for row in rows],
        SIGHTING_SCHEMA.toDDL(),
    )


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def make_box_ring(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def layer(spark: SparkSession, shapes: dict[str, list | None]) -> DataFrame:
    return create_local_table(
        spark, shapes.items(), f"name string, polygons {POLYGONS_TYPE.simpleString()}"
    )
