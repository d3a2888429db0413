"""Cosine similarity between the rows of a table with `row_id` and `embedding` columns.

Identical vectors are deduplicated before comparison, and the results are joined back to the original
rows. Each operator takes a tiling that determines which vector pairs are compared. The complete tiling gives
exact results at a cost quadratic in the number of distinct vectors; `vector_cells` offers cheaper tilings.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.functions.vectors import is_nonzero_vector
from rentlens.operators.matrices import compute_moments, to_list_array
from rentlens.operators.ranking import top_n_per_group
from rentlens.operators.vector_tiles import (
    TILE_SIDE,
    Reducer,
    Tiling,
    Vectors,
    complete_tiling,
    iter_cosine_blocks,
)
from rentlens.session import checkpoint_dataframe
from rentlens.sources.scratch import TempTable

# Similarities within this tolerance are treated as ties and ordered by ascending id.
TIE_TOLERANCE = 1e-12
MATCHES = "vector_id bigint, other_id bigint, similarity double"

_COPIES_PER_SALT, _LANES = 256, 4096


def filter_nonzero_embeddings(rows: DataFrame) -> DataFrame:
    """Return the rows whose embedding is neither null nor all zeros."""
    return rows.where(is_nonzero_vector("embedding"))


def as_vectors(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Convert rows to a vector table without deduplicating, using `key` as the `vector_id`."""
    return rows.selectExpr(f"{key} AS vector_id", "1L AS copies", "embedding")


def embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding, used as the deduplication key."""
    return struct(
        *[xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")]
    )


def _salts(copies: str) -> Column:
    return ceil(col(copies) / _COPIES_PER_SALT)


@dataclass(frozen=True)
class DistinctVectors:
    """A table's `count` distinct `vectors`, keyed by minimum row id, and the mapping of its `rows` to them."""

    vectors: DataFrame
    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> "DistinctVectors":
        """Deduplicate the embeddings in `df`."""
        bucket = pmod(xxhash64("row_id"), lit(_LANES))
        rows = filter_nonzero_embeddings(df).withColumns(
            {"digest": embedding_digest(), "lane": bucket}
        )
        deduplicated = rows.groupBy("digest").agg(
            F.min("row_id").alias("vector_id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
            collect_set("lane").alias("lanes"),
        )
        # Unlike a checkpoint, a temp table is columnar and releases the vectors' shuffle files immediately.
        vectors = TempTable(deduplicated, "distinct-vectors").rows
        # Salt the join with each vector's row buckets (`lane`), so its duplicates do not all land in one task.
        vector_ids = vectors.select(
            "digest", explode("lanes").alias("lane"), "vector_id", "copies"
        )
        row_mapping = rows.select("row_id", "digest", "lane").join(
            vector_ids.hint("merge"), ["digest", "lane"]
        )
        salted = row_mapping.select(
            "vector_id",
            "row_id",
            pmod(xxhash64("row_id"), _salts("copies")).alias("salt"),
        )
        return cls(
            vectors.drop("digest", "lanes"),
            checkpoint_dataframe(salted),
            vectors.count(),
        )

    def by_row(self, results: DataFrame) -> DataFrame:
        """Join per-vector results back to each `row_id`. The join is salted to avoid skew from duplicates."""
        salts = self.vectors.select(
            "vector_id", explode(sequence(lit(0), _salts("copies") - 1)).alias("salt")
        )
        return self.rows.join(
            results.join(salts.hint("merge"), "vector_id").hint("merge"),
            ["vector_id", "salt"],
        )

    def complete_tiling(self, tile_side: int = TILE_SIDE) -> Tiling:
        """Return a tiling that compares all pairs of vectors."""
        return complete_tiling(self.vectors, self.count, tile_side)


class _Hits(NamedTuple):
    """Matches within a tile, as query (`visitor`) and candidate (`resident`) indices with their similarities."""

    visitor: np.ndarray = np.empty(0, int)
    resident: np.ndarray = np.empty(0, int)
    similarity: np.ndarray = np.empty(0)

    @classmethod
    def above(
        cls,
        threshold,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        cosines: np.ndarray,
    ) -> "_Hits":
        row_idx, col_idx = np.divmod(
            np.flatnonzero(cosines > threshold), len(candidate_idx)
        )
        return cls(
            query_idx[row_idx], candidate_idx[col_idx], cosines[row_idx, col_idx]
        )

    @classmethod
    def joined(cls, parts: list["_Hits"]) -> "_Hits":
        return cls(*map(np.concatenate, zip(cls(), *parts, strict=True)))

    def pick(self, indexer: np.ndarray) -> "_Hits":
        return _Hits(*(column[indexer] for column in self))


class _ThresholdMatchReducer(Reducer):
    """Emits pairs above a threshold immediately, so a tile full of near-duplicates does not buffer them."""

    def __init__(self, threshold: float, queries: Vectors, candidates: Vectors):
        super().__init__(queries, candidates)
        self.threshold = threshold

    def floor(self, query_idx: np.ndarray) -> float:
        return self.threshold

    def add(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> list:
        return self.add_pairs(
            *_Hits.above(self.threshold, query_idx, candidate_idx, cosines)
        )

    def add_pairs(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> list:
        hits = _Hits(query_idx, candidate_idx, cosines).pick(cosines > self.threshold)
        ids = np.stack(
            [self.visitors.ids[hits.visitor], self.residents.ids[hits.resident]]
        )
        copies = np.stack(
            [self.visitors.copies[hits.visitor], self.residents.copies[hits.resident]]
        )
        is_ordered = ids[0] <= ids[1]
        return [
            *np.where(is_ordered, ids, ids[::-1]),
            hits.similarity,
            *np.where(is_ordered, copies, copies[::-1]),
        ]


class _MatchCountReducer(Reducer):
    """Counts the matching candidate rows, including duplicates, per query and threshold."""

    def __init__(
        self, thresholds: Sequence[float], queries: Vectors, candidates: Vectors
    ):
        super().__init__(queries, candidates)
        self.thresholds = thresholds
        self.counts = np.zeros((len(queries.ids), len(thresholds)), np.int64)

    def floor(self, query_idx: np.ndarray) -> float:
        return min(self.thresholds)

    def add(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        self.add_pairs(
            *_Hits.above(min(self.thresholds), query_idx, candidate_idx, cosines)
        )

    def add_pairs(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        for counts, threshold in zip(self.counts.T, self.thresholds, strict=True):
            np.add.at(
                counts,
                query_idx,
                self.residents.copies[candidate_idx] * (cosines > threshold),
            )

    def finish(self) -> list:
        return [self.visitors.ids, to_list_array(self.counts)]


class _TopKReducer(Reducer):
    """Keeps each query's `count` most similar candidates. Hits store candidate ids to stay valid across blocks."""

    def __init__(self, count: int, queries: Vectors, candidates: Vectors):
        super().__init__(queries, candidates)
        self.count, self.found = count, []
        # Running top-k similarities per query, with the minimum in the first column.
        self.best = np.full((len(queries.ids), count), -np.inf)
        if queries.floors is not None:
            self.best[:] = queries.floors[:, None]

    def move_on(self, candidates: Vectors) -> None:
        super().move_on(candidates)
        if sum(len(hits.visitor) for hits in self.found) > 2 * self.best.size:
            self.found = [self._leading()]

    def floor(self, query_idx: np.ndarray) -> np.ndarray:
        return self.best[query_idx, 0] - TIE_TOLERANCE

    def add(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        can_improve = cosines.max(axis=1) > self.best[query_idx, 0] - TIE_TOLERANCE
        query_idx, combined = query_idx[can_improve], np.hstack(
            [cosines[can_improve], self.best[query_idx[can_improve]]]
        )
        self.best[query_idx] = np.partition(combined, -self.count, axis=1)[
            :, -self.count :
        ]
        lower_bound = self.best[query_idx, :1] - TIE_TOLERANCE
        hits = _Hits.above(
            lower_bound,
            query_idx,
            self.residents.ids[candidate_idx],
            combined[:, : len(candidate_idx)],
        )
        self.found.append(self._trimmed(hits))

    def add_pairs(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        hits = _Hits(query_idx, self.residents.ids[candidate_idx], cosines)
        self.found.append(hits.pick(cosines > self.best[query_idx, 0] - TIE_TOLERANCE))

    def finish(self) -> list:
        hits = self._leading()
        return [self.visitors.ids[hits.visitor], hits.resident, hits.similarity]

    def _leading(self) -> _Hits:
        hits = _Hits.joined(self.found)
        return self._trimmed(
            hits.pick(hits.similarity > self.best[hits.visitor, 0] - TIE_TOLERANCE)
        )

    def _trimmed(self, hits: _Hits) -> _Hits:
        """Keep at most `count` hits per query, breaking ties by ascending id."""
        if np.bincount(hits.visitor, minlength=1).max() <= self.count:
            return hits
        hits = hits.pick(np.lexsort((-hits.similarity, hits.visitor)))
        tie_group = np.cumsum(np.diff(hits.similarity, prepend=np.inf) < -TIE_TOLERANCE)
        hits = hits.pick(np.lexsort((hits.resident, tie_group, hits.visitor)))
        return hits.pick(
            np.arange(len(hits.visitor)) - np.searchsorted(hits.visitor, hits.visitor)
            < self.count
        )


class _BottomKReducer(_TopKReducer):
    """Keeps each query's `count` least similar candidates, with their similarities negated."""

    floor = Reducer.floor

    def add(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        super().add(query_idx, candidate_idx, -cosines)

    def add_pairs(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        super().add_pairs(query_idx, candidate_idx, -cosines)


def find_matching_vectors(tiling: Tiling, threshold: float) -> DataFrame:
    """Return the distinct compared pairs with a similarity above `threshold`, with `vector_id` <= `other_id`."""
    schema = f"{MATCHES}, copies bigint, other_copies bigint"
    matches = tiling.compare(
        partial(_ThresholdMatchReducer, threshold), schema, both_ways=False
    )
    return matches.groupBy("vector_id", "other_id", "copies", "other_copies").agg(
        F.max("similarity").alias("similarity")
    )


def find_similar_pairs(
    distinct: DistinctVectors, tiling: Tiling, threshold: float
) -> DataFrame:
    """Return the row pairs, `row_id_a` < `row_id_b`, that the tiling finds with a `similarity` above `threshold`.

    The joins back to the rows are salted by duplicate count to spread large groups across tasks.
    """
    pairs = find_matching_vectors(tiling, threshold).where(
        "vector_id < other_id OR copies > 1"
    )
    for vector_col, copies_col, row_col in (
        ("vector_id", "copies", "a"),
        ("other_id", "other_copies", "b"),
    ):
        salted = pairs.withColumn(
            "salt", explode(sequence(lit(0), _salts(copies_col) - 1))
        )
        pairs = salted.join(
            distinct.rows.toDF(vector_col, row_col, "salt").hint("merge"),
            [vector_col, "salt"],
        ).drop("salt")
    return pairs.where("vector_id < other_id OR a < b").selectExpr(
        "least(a, b) AS row_id_a", "greatest(a, b) AS row_id_b", "similarity"
    )


def neighbour_counts(
    distinct: DistinctVectors, tiling: Tiling, thresholds: Sequence[float]
) -> DataFrame:
    """Return, per `row_id`, the `counts` of rows (including itself) with a similarity above each threshold."""
    totals = array(*[F.sum(col("counts")[i]) for i in range(len(thresholds))]).alias(
        "counts"
    )
    partial_counts = tiling.compare(
        partial(_MatchCountReducer, thresholds),
        "vector_id bigint, counts array<bigint>",
    )
    counts = partial_counts.groupBy("vector_id").agg(totals)
    return distinct.by_row(counts).select("row_id", "counts")


def _prune_to_top_k_candidates(matches: DataFrame, count: int) -> DataFrame:
    """Return a superset of each vector's top `count` matches and their ties, pruned before the shuffle."""
    bucket_rank = dense_rank().over(
        Window.partitionBy("vector_id").orderBy(desc("level"))
    )
    bucketed = matches.withColumn(
        "level", F.floor(col("similarity") / (1000 * TIE_TOLERANCE))
    )
    return (
        bucketed.withColumn("level_no", bucket_rank)
        .where(col("level_no") <= count + 1)
        .select(matches.columns)
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    similarity_window = Window.partitionBy("vector_id").orderBy(
        desc("similarity"), "other_id"
    )
    with_gaps = matches.withColumn(
        "drops",
        lag("similarity").over(similarity_window) - col("similarity") > TIE_TOLERANCE,
    )
    with_tie_groups = with_gaps.withColumn(
        "tie_group", count_if("drops").over(similarity_window)
    )
    return top_n_per_group(
        with_tie_groups, ["vector_id"], ["tie_group", "other_id"], count
    ).drop("drops", "tie_group")


def find_nearest_neighbours(
    distinct: DistinctVectors, tiling: Tiling, count: int
) -> DataFrame:
    """Return each row's `count` nearest neighbours among the vectors the tiling compares it with.

    The result has the columns `row_id`, `place` (the rank), `neighbour_row_id` and `similarity`.
    """
    return leading_rows(
        distinct,
        tiling.for_best(count + 1).compare(partial(_TopKReducer, count + 1), MATCHES),
        count,
    )


def find_farthest_rows(
    distinct: DistinctVectors, tiling: Tiling, count: int
) -> DataFrame:
    """Return each row's `count` farthest rows as `row_id`, `place`, `other_row_id` and cosine `distance` (0 to 2)."""
    matches = tiling.for_best(count + 1, sign=-1).compare(
        partial(_BottomKReducer, count + 1), MATCHES
    )
    farthest = leading_rows(distinct, matches, count)
    return farthest.selectExpr(
        "row_id",
        "place",
        "neighbour_row_id AS other_row_id",
        "1 + similarity AS distance",
    )


def find_nearest_in_corpus(
    queries: DistinctVectors, corpus: DistinctVectors, tiling: Tiling, count: int
) -> DataFrame:
    """Like `find_nearest_neighbours`, but search a separate `corpus`. The tiling must route `queries` to it."""
    neighbour_lists = _collect_top_k_rows(
        corpus, tiling.compare(partial(_TopKReducer, count), MATCHES), count
    )
    return _explode_neighbours(queries.by_row(neighbour_lists))


def leading_rows(
    distinct: DistinctVectors, matches: DataFrame, count: int
) -> DataFrame:
    """Build the result of `find_nearest_neighbours` from any `MATCHES` that include each vector's self-match.

    Rows with the same vector share one list of `count + 1` neighbours, and each row filters itself out of it.
    """
    without_self = expr(
        f"slice(filter(best, entry -> entry.other_id != row_id), 1, {count})"
    )
    return _explode_neighbours(
        distinct.by_row(_collect_top_k_rows(distinct, matches, count + 1)).withColumn(
            "best", without_self
        )
    )


def _collect_top_k_rows(
    corpus: DistinctVectors, matches: DataFrame, count: int
) -> DataFrame:
    """Expand vector matches to corpus rows and collect the top `count` per `vector_id` into the `best` array."""
    first_rows = top_n_per_group(corpus.rows, ["vector_id"], ["row_id"], count)
    expanded = _prune_to_top_k_candidates(matches, count).join(
        first_rows.selectExpr("vector_id AS other_id", "row_id"), "other_id"
    )
    ranked = _rank_matches(
        expanded.selectExpr("vector_id", "row_id AS other_id", "similarity"), count
    )
    return ranked.groupBy("vector_id").agg(
        expr("sort_array(collect_list(struct(place, other_id, similarity))) best")
    )


def _explode_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    entries = neighbour_lists.select("row_id", posexplode("best").alias("at", "entry"))
    return entries.selectExpr(
        "row_id",
        "at + 1 AS place",
        "entry.other_id AS neighbour_row_id",
        "entry.similarity",
    )


def find_nearest_to_queries(
    vectors: DataFrame,
    query_table: pa.Table,
    count: int,
    threshold: float = -math.inf,
    from_same_table: bool = True,
) -> DataFrame:
    """Find the `count` nearest neighbours of each vector in a small `query_table`, in one scan without a wide shuffle.

    Returns the query's `vector_id`, and the `place`, `other_id` and `similarity` of each match above `threshold`.
    """
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(query_table)
    schema = to_arrow_schema(StructType.fromDDL(MATCHES))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and broadcast_queries.value.num_rows:
                queries = Vectors(broadcast_queries.value)
                candidates = Vectors(batch)
                candidate_idx = np.arange(batch.num_rows)
                reducer = _TopKReducer(count + 1, queries, candidates)
                for chunk_idx, cosines in iter_cosine_blocks(
                    queries, np.arange(len(queries.ids)), candidates, candidate_idx
                ):
                    reducer.add(chunk_idx, candidate_idx, cosines)
                yield pa.record_batch(reducer.finish(), schema=schema)

    matches = vectors.mapInArrow(search_partition, MATCHES).where(
        col("similarity") > threshold
    )
    return _rank_matches(
        _prune_to_top_k_candidates(
            matches.where("vector_id != other_id") if from_same_table else matches,
            count,
        ),
        count,
    )


def similarity_moments(df: DataFrame) -> tuple[int, float | None, float | None]:
    """Return the vector count, and the mean and population standard deviation of the cosine over all ordered pairs.

    No pairs are materialized. For unit vectors the mean cosine is the squared norm of their mean, and the mean
    squared cosine is the squared Frobenius norm of their second moment.
    """
    moments = compute_moments(
        filter_nonzero_embeddings(df), "embedding", normalize=True
    )
    if not moments.count:
        return 0, None, None
    variance = (
        np.sum(moments.covariance**2)
        + 2 * moments.mean @ moments.covariance @ moments.mean
    )
    return (
        moments.count,
        float(moments.mean @ moments.mean),
        math.sqrt(max(variance, 0)) if moments.varies else 0.0,
    )
