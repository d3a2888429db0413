"""Tiled pairwise comparison of vectors.

A tile pairs a bounded block of query vectors (`visitors`) with a bounded block of candidates (`residents`).
A task multiplies the two blocks and reduces the products immediately, so it emits only matches, counts or top
neighbours, and the full cross join is never materialized.

Vector tables have the columns `vector_id`, `copies` and `embedding`.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.operators.matrices import to_matrix, normalize_rows
from rentlens.session import default_settings, make_temp_path
from rentlens.sources import storage
from rentlens.sources.scratch import SHUFFLE_CLEANUP_CONF

# One side of a tile is about 25 MB at 384 dimensions.
TILE_SIDE = 16_384
_PRODUCTS_AT_ONCE = 1 << 22
_ROUGH_PRODUCTS_AT_ONCE = 1 << 19
_MAX_TASKS = 100_000
# A nearly square subtile multiplies faster than a narrow one of the same area.
_PATCH_VISITORS = 1024
_PATCH_RESIDENTS = 2048
_PAIRS_AT_ONCE = 256
# Gathering two vectors for a single dot product costs as much as this many dot products in a matrix multiplication.
SINGLE_PAIR_COST = 64
# Lower bounds are computed from every Nth block, so about N times the requested number of matches exceed them.
_BLOCK_SAMPLING_INTERVAL = 12


class Vectors:
    """An in-memory batch of vectors, normalized to unit length."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.ids = rows["vector_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.directions = normalize_rows(to_matrix(rows["embedding"]))
        self.floors = rows["floor"].to_numpy() if "floor" in rows.column_names else None


class Reducer(ABC):
    """Aggregates the cosine similarities of one tile, or of several tiles that share the same queries."""

    def __init__(self, queries: Vectors, candidates: Vectors):
        self.visitors = queries
        self.residents = candidates

    def move_on(self, candidates: Vectors) -> None:
        """Switch to another block of candidates, keeping the results accumulated so far."""
        self.residents = candidates

    def floor(self, query_idx: np.ndarray) -> np.ndarray | float:
        """Return the cosine at or below which candidates can be skipped for the queries at these indices."""
        return -np.inf

    @abstractmethod
    def add(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> list | None:
        """Process the cosine matrix for the vectors at these indices. Return the columns of any finalized rows."""

    def add_pairs(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> list | None:
        """Like `add`, for individual pairs instead of a matrix. Only reducers with a lower bound need this."""
        raise NotImplementedError

    def finish(self) -> list | None:
        """Return the columns of any remaining rows after the whole tile has been processed."""
        return None


ReducerFactory = Callable[[Vectors, Vectors], Reducer]


def iter_cosine_blocks(
    queries: Vectors,
    query_idx: np.ndarray,
    candidates: Vectors,
    candidate_idx: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and their cosines with the selected candidates, in bounded chunks of queries."""
    candidate_matrix = candidates.directions[candidate_idx].T
    chunk_size = max(_PRODUCTS_AT_ONCE // max(candidate_matrix.shape), 1)
    for start in range(0, len(query_idx), chunk_size):
        chunk_idx = query_idx[start : start + chunk_size]
        yield chunk_idx, queries.directions[chunk_idx] @ candidate_matrix


def iter_subtiles(
    num_queries: int, num_candidates: int
) -> Iterator[tuple[slice, slice]]:
    """Yield the row and column slices of a tile's bounded subtiles, evenly sized to avoid a small remainder."""

    def split_evenly(length: int, max_size: int) -> list[slice]:
        return list(
            starmap(
                slice,
                pairwise(
                    np.linspace(0, length, math.ceil(length / max_size) + 1, dtype=int)
                ),
            )
        )

    return product(
        split_evenly(num_queries, _PATCH_VISITORS),
        split_evenly(num_candidates, _PATCH_RESIDENTS),
    )


def reduce_candidate_pairs(
    reducer: Reducer,
    reverse_reducer: Reducer | None,
    rows: slice,
    columns: slice,
    pair_mask: np.ndarray,
) -> Iterator[list | None]:
    """Compute exact cosines for the subtile pairs selected by `pair_mask` and pass them to the reducers.

    If the mask is so dense that gathering individual pairs would cost more, multiply the whole subtile instead.
    """
    query_matrix = reducer.visitors.directions[rows]
    candidate_matrix = reducer.residents.directions[columns]
    if np.count_nonzero(pair_mask) * SINGLE_PAIR_COST > pair_mask.size:
        query_idx = rows.start + np.arange(len(query_matrix))
        candidate_idx = columns.start + np.arange(len(candidate_matrix))
        yield reducer.add(
            query_idx, candidate_idx, cosines := query_matrix @ candidate_matrix.T
        )
        yield reverse_reducer and reverse_reducer.add(
            candidate_idx, query_idx, cosines.T
        )
        return
    row_idx, col_idx = np.divmod(np.flatnonzero(pair_mask), len(candidate_matrix))
    chunks = np.split(
        np.stack([row_idx, col_idx]),
        range(_PAIRS_AT_ONCE, len(row_idx), _PAIRS_AT_ONCE),
        axis=1,
    )
    cosines = np.concatenate(
        [np.einsum("ij,ij->i", query_matrix[a], candidate_matrix[b]) for a, b in chunks]
    )
    yield reducer.add_pairs(rows.start + row_idx, columns.start + col_idx, cosines)
    yield reverse_reducer and reverse_reducer.add_pairs(
        columns.start + col_idx, rows.start + row_idx, cosines
    )


def assign_vector_bucket(num_buckets: Column | int) -> Column:
    """Hash `vector_id` uniformly to a bucket number below `num_buckets`."""
    return pmod(xxhash64("vector_id"), num_buckets)


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:]), strict=True))


def _probe_cells(
    reducer: Reducer,
    queries_f32: np.ndarray,
    probe_bitmap: np.ndarray,
    candidate_cells: np.ndarray,
) -> Iterator[list | None]:
    """Compare the candidates in each cell with the queries that probe it.

    The single-precision `queries_f32` are used only to skip queries that cannot reach their lower bound in a
    cell, with a margin that exceeds the float32 rounding error.
    """
    queries = reducer.visitors
    candidates = reducer.residents
    margin = (queries_f32.shape[1] + 4) * np.finfo(np.float32).eps
    for cell, candidate_idx in _group_indices_by_value(candidate_cells).items():
        query_idx = np.flatnonzero(np.unpackbits(probe_bitmap[cell]))
        candidate_matrix = candidates.directions[candidate_idx]
        candidates_f32 = candidate_matrix.astype(np.float32)
        chunk_size = max(_ROUGH_PRODUCTS_AT_ONCE // max(candidate_matrix.shape), 64)
        for start in range(0, len(query_idx), chunk_size):
            chunk_idx = query_idx[start : start + chunk_size]
            chunk_idx = chunk_idx[
                ~(
                    (candidates_f32 @ queries_f32[chunk_idx].T).max(axis=0) + margin
                    < reducer.floor(chunk_idx)
                )
            ]
            if len(chunk_idx):
                yield reducer.add(
                    chunk_idx,
                    candidate_idx,
                    queries.directions[chunk_idx] @ candidate_matrix.T,
                )


def _reduce_routed(
    queries: Vectors,
    probe_bitmap: np.ndarray,
    candidate_blocks: list[str],
    new_reducer: ReducerFactory,
) -> Iterator[list | None]:
    queries_f32 = queries.directions.astype(np.float32)
    is_probed = probe_bitmap.any(axis=1)
    reducer = None
    for path in candidate_blocks:
        if is_probed[_read_rows(path, ["cell"])["cell"].to_numpy()].any():
            rows = _read_rows(path)
            if reducer:
                reducer.move_on(Vectors(rows))
            else:
                reducer = new_reducer(queries, Vectors(rows))
            yield from _probe_cells(
                reducer, queries_f32, probe_bitmap, rows["cell"].to_numpy()
            )
    yield reducer and reducer.finish()


def _reduce_blocks(
    one: Vectors, other: Vectors, new_reducer: ReducerFactory, both_ways: bool
) -> Iterator[list | None]:
    reducer = new_reducer(one, other)
    reverse_reducer = new_reducer(other, one) if both_ways else None
    candidate_idx = np.arange(len(other.ids))
    for chunk_idx, cosines in iter_cosine_blocks(
        one, np.arange(len(one.ids)), other, candidate_idx
    ):
        yield reducer.add(chunk_idx, candidate_idx, cosines)
        if reverse_reducer:
            yield reverse_reducer.add(candidate_idx, chunk_idx, cosines.T)
    yield reducer.finish()
    if reverse_reducer:
        yield reverse_reducer.finish()


def _compute_similarity_lower_bounds(
    queries: Vectors, sample_blocks: list[str], count: int, sign: int
) -> np.ndarray:
    """Return each query's `count`-th largest signed cosine in the sample, minus twice the float32 error bound."""
    queries_f32 = sign * queries.directions.astype(np.float32)
    top_scores = np.full((len(queries.ids), count), -np.inf, np.float32)
    for block in filter(None, map(_read_block, sample_blocks)):
        candidates_f32 = block.directions.astype(np.float32)
        for rows, columns in iter_subtiles(len(queries_f32), len(candidates_f32)):
            scores = queries_f32[rows] @ candidates_f32[columns].T
            top_view = top_scores[rows]
            can_improve = scores.max(axis=1) > top_view[:, 0]
            top_view[can_improve] = np.partition(
                np.hstack([scores[can_improve], top_view[can_improve]]), -count
            )[:, -count:]
    return top_scores[:, 0] - 2 * (queries_f32.shape[1] + 4) * np.finfo(np.float32).eps


def _reduce_with_lower_bounds(
    one: Vectors,
    other: Vectors,
    new_reducer: ReducerFactory,
    both_ways: bool,
    sign: int,
) -> Iterator[list | None]:
    reducer = new_reducer(one, other)
    reverse_reducer = new_reducer(other, one) if both_ways else None
    queries_f32 = sign * one.directions.astype(np.float32)
    candidates_f32 = other.directions.astype(np.float32)
    for rows, columns in iter_subtiles(len(queries_f32), len(candidates_f32)):
        scores = queries_f32[rows] @ candidates_f32[columns].T
        pair_mask = scores > one.floors[rows, None]
        if reverse_reducer:
            pair_mask |= scores > other.floors[columns]
        yield from reduce_candidate_pairs(
            reducer, reverse_reducer, rows, columns, pair_mask
        )
    yield reducer.finish()
    yield reverse_reducer and reverse_reducer.finish()


def _to_record_batches(
    results: Iterator[list | None], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(columns, schema=schema)
        for columns in results
        if columns and len(columns[0])
    )


class Tiling(ABC):
    """A strategy that determines which vector pairs are compared."""

    @abstractmethod
    def compare(
        self, new_reducer: ReducerFactory, schema: str, both_ways: bool = True
    ) -> DataFrame:
        """Return the reducer output for all tiles. Unless `both_ways`, a pair may be compared in one order only."""

    def for_best(self, count: int, sign: int = 1) -> "Tiling":
        """Return an equivalent tiling for keeping each vector's `count` largest cosines (smallest if `sign` is -1)."""
        return self


@dataclass(frozen=True)
class RoutedTiling(Tiling):
    """Compares each query with the candidates in the cells it is routed to.

    Each side is stored once in files, with each vector's `cell` and its file number as `tile`. A task loads one
    block of queries and scans the candidate blocks they need, one at a time. Vectors are therefore not replicated,
    routes are not stored, and each query's results are emitted once, however many cells it probes.

    `route` maps unit query vectors to a packed bitmap with one row per cell, marking the queries that probe it.
    """

    spark: SparkSession
    visitor_blocks: list[str]
    resident_blocks: list[str]
    route: Callable[[np.ndarray], np.ndarray]

    @property
    def visitors(self) -> DataFrame:
        return self.spark.read.parquet(*self.visitor_blocks)

    @property
    def residents(self) -> DataFrame:
        return self.spark.read.parquet(*self.resident_blocks)

    def compare(
        self, new_reducer: ReducerFactory, schema: str, both_ways: bool = True
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        query_blocks = self.visitor_blocks
        candidate_blocks = self.resident_blocks
        route = self.route

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id in (
                block_id for batch in batches for block_id in batch["id"].to_pylist()
            ):
                if queries := _read_block(query_blocks[block_id]):
                    results = _reduce_routed(
                        queries,
                        route(queries.directions),
                        candidate_blocks,
                        new_reducer,
                    )
                    yield from _to_record_batches(results, arrow_schema)

        return _create_task_range(self.spark, len(query_blocks)).mapInArrow(
            compare_tiles, schema
        )


def _create_task_range(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(count, numPartitions=max(1, min(count, _MAX_TASKS)))


def _read_rows(path: str, columns: list[str] | None = None) -> pa.Table:
    filesystem, location = storage.arrow_location(path)
    with filesystem.open_input_file(location) as file:
        return pq.ParquetFile(file).read(columns, use_threads=False)


def _read_block(path: str) -> Vectors | None:
    rows = _read_rows(path)
    # Spark writes a file for the first partition even if it has no rows.
    return Vectors(rows) if rows.num_rows else None


def write_blocks(vectors: DataFrame) -> list[str]:
    """Write each partition to a file in the shared temp directory and return the paths. Shuffle files are removed."""
    spark = vectors.sparkSession
    output_dir = storage.qualify_path(spark, make_temp_path(spark, "vector-blocks"))
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        vectors.write.parquet(output_dir)
    return [
        f"{output_dir}/{name}" for name in storage.names(spark, output_dir, "*.parquet")
    ]


@dataclass(frozen=True)
class ExhaustiveTiling(Tiling):
    """Compares every pair of vectors once, including each vector with itself.

    The vectors are stored once, in the files listed in `blocks`. A task receives tile ids and reads the two files
    for each tile, so the shuffle size does not grow with the number of tiles.
    """

    spark: SparkSession
    blocks: list[str]

    def sample(self, count: int) -> np.ndarray:
        """Return up to `count` unit vectors. They form a random sample because the blocks are hash-partitioned."""
        rows = (
            row
            for block in map(_read_block, self.blocks)
            if block
            for row in block.directions
        )
        return np.array(list(islice(rows, count)) or np.empty((0, 1)))

    def for_best(self, count: int, sign: int = 1) -> Tiling:
        if not (blocks := self.blocks):
            return self
        sample_blocks = blocks[::-_BLOCK_SAMPLING_INTERVAL]
        schema = self.spark.read.parquet(blocks[0]).schema.add("floor", "float")

        def add_lower_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                _read_rows(blocks[block_id])
                for batch in batches
                for block_id in batch["id"].to_pylist()
            ):
                if rows.num_rows:
                    yield from rows.append_column(
                        "floor",
                        [
                            _compute_similarity_lower_bounds(
                                Vectors(rows), sample_blocks, count, sign
                            )
                        ],
                    ).to_batches()

        with_lower_bounds = _create_task_range(self.spark, len(blocks)).mapInArrow(
            add_lower_bounds, schema
        )
        return _LowerBoundTiling(self.spark, write_blocks(with_lower_bounds), sign)

    def _tile_routine(self) -> Callable[..., Iterator[list | None]]:
        return _reduce_blocks

    def compare(
        self, new_reducer: ReducerFactory, schema: str, both_ways: bool = True
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        blocks = self.blocks
        reduce_tile = self._tile_routine()

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tile_ids = (
                tile_id for batch in batches for tile_id in batch["id"].to_pylist()
            )
            for block_row, row_tile_ids in groupby(
                tile_ids, lambda tile_id: (math.isqrt(8 * tile_id + 1) - 1) // 2
            ):
                candidates = _read_block(blocks[block_row])
                for block_col in (
                    tile_id - block_row * (block_row + 1) // 2
                    for tile_id in row_tile_ids
                ):
                    queries = (
                        _read_block(blocks[block_col])
                        if block_col < block_row
                        else candidates
                    )
                    if queries and candidates:
                        results = reduce_tile(
                            queries,
                            candidates,
                            new_reducer,
                            both_ways and block_col < block_row,
                        )
                        yield from _to_record_batches(results, arrow_schema)

        return _create_task_range(
            self.spark, len(blocks) * (len(blocks) + 1) // 2
        ).mapInArrow(compare_tiles, schema)


@dataclass(frozen=True)
class _LowerBoundTiling(ExhaustiveTiling):
    """Prunes pairs using each vector's `floor`, a known lower bound on the similarity of its top-k matches.

    Tiles are multiplied in single precision, and only pairs above a lower bound are recomputed exactly. The number
    of such pairs per vector does not grow with the table, so neither does the output per vector.
    """

    sign: int

    def _tile_routine(self) -> Callable[..., Iterator[list | None]]:
        return partial(_reduce_with_lower_bounds, sign=self.sign)


def complete_tiling(
    vectors: DataFrame, count: int, tile_side: int = TILE_SIDE
) -> ExhaustiveTiling:
    """Write `count` vectors to the shared temp directory in blocks of up to about `tile_side` and tile all pairs."""
    spark = vectors.sparkSession
    num_partitions = max(
        math.ceil(count / tile_side),
        math.isqrt(4 * spark.sparkContext.defaultParallelism),
    )
    partitioned = vectors.select("vector_id", "copies", "embedding").repartition(
        num_partitions, "vector_id"
    )
    return ExhaustiveTiling(spark, write_blocks(partitioned))
