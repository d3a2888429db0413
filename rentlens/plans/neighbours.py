"""Distribution statistics and similarity search for listing description embeddings."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size

from rentlens.functions import vectors
from rentlens.ml.encoders import PrincipalComponents
from rentlens.ml.stages import fit_and_save
from rentlens.ml.text import DIMENSIONS
from rentlens.operators import matrices, quantiles, similarity
from rentlens.operators.lookups import create_local_table
from rentlens.operators.neighbour_graph import WIDTH, NeighbourGraph
from rentlens.operators.ranking import with_row_index
from rentlens.operators.screening import ScreenedTiling
from rentlens.operators.similarity import DistinctVectors
from rentlens.operators.vector_cells import nearby_tiling
from rentlens.operators.vector_tiles import Tiling, complete_tiling
from rentlens.session import checkpoint_dataframe
from rentlens.settings import SEED
from rentlens.sources.tables import (
    get_current_version,
    read_input_table,
    read_version,
    write_table,
)

CLOSE_SIMILARITY = 0.75
THRESHOLD_PERCENTS = (60, 65, 70, 75)
NEIGHBOURS = 10
# Row positions used as queries in the nearest-neighbour spot check.
SPOT_CHECK_POSITIONS = (662, 21795)

_PAIR_RECALL = 0.98
_NEIGHBOUR_RECALL = 0.95
_CALIBRATION_MATCHES = 200
_DECIMALS = 9


def _load_nonzero_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return similarity.filter_nonzero_embeddings(
        read_input_table(spark, tables, "description_vectors")
    )


def _load_distinct_vectors(spark: SparkSession, tables: str) -> DistinctVectors:
    return DistinctVectors.of(read_input_table(spark, tables, "description_vectors"))


def _build_exact_threshold_tiling(
    distinct_vectors: DistinctVectors, threshold: float
) -> Tiling:
    return ScreenedTiling.of(distinct_vectors.complete_tiling(), threshold)


def _index_row_ids(embeddings_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each `row_id` with its `row_index`, and the row count. Only the ids are sorted, not the vectors."""
    indexed_df = with_row_index(embeddings_df.select("row_id"), ["row_id"])
    return indexed_df, indexed_df.count()


def find_neighbours_at_positions(
    embeddings_df: DataFrame, positions: Sequence[int], count: int = NEIGHBOURS
) -> DataFrame:
    """Find the nearest neighbours of the rows at `positions` in `row_id` order. Out-of-range positions wrap around."""
    indexed_df, row_count = _index_row_ids(embeddings_df)
    query_ids_df = indexed_df.filter(
        col("row_index").isin([position % max(row_count, 1) for position in positions])
    )
    vectors_df = similarity.as_vectors(embeddings_df)
    query_vectors = vectors_df.filter(
        col("vector_id").isin([row.row_id for row in query_ids_df.collect()])
    ).toArrow()
    return similarity.find_nearest_to_queries(
        vectors_df, query_vectors, count
    ).selectExpr(
        "vector_id AS probe_row_id", "place", "other_id AS row_id", "similarity"
    )


def build_similarity_heatmap(
    embeddings_df: DataFrame, min_stride: int = 10, max_size: int = 2000
) -> DataFrame:
    """Return the upper triangle of the similarity matrix, downsampled to at most `max_size` rows and columns."""
    indexed_df, row_count = _index_row_ids(embeddings_df)
    stride = max(min_stride, math.ceil(row_count / max_size))
    sample_ids_df = broadcast(indexed_df.filter(col("row_index") % stride == 0))
    sample_df = checkpoint_dataframe(
        similarity.as_vectors(embeddings_df.join(sample_ids_df, "row_id", "left_semi"))
    )
    pairs_df = similarity.find_matching_vectors(
        complete_tiling(sample_df, math.ceil(row_count / stride)), -math.inf
    )
    return (
        pairs_df.withColumnsRenamed({"vector_id": "row_id_a", "other_id": "row_id_b"})
        .join(sample_ids_df.toDF("row_id_a", "index_a"), "row_id_a")
        .join(sample_ids_df.toDF("row_id_b", "index_b"), "row_id_b")
        .select(
            "index_a",
            "index_b",
            "row_id_a",
            "row_id_b",
            F.round("similarity", _DECIMALS).alias("similarity"),
        )
    )


def refresh_neighbours(
    embeddings_df: DataFrame, path: str, count: int = NEIGHBOURS
) -> DataFrame:
    """Write the `count` approximate nearest neighbours of each `row_id` to `path`, warm-starting from the last run.

    `embeddings_df` must be the full current table. The neighbour graph is written first, to `<path>_graph`, with
    per-iteration statistics in its `passes` metadata. Any previous graph is a valid starting point, so a run that
    fails between the two writes is safe to retry.
    """
    spark = embeddings_df.sparkSession
    distinct_vectors = DistinctVectors.of(embeddings_df)
    version = get_current_version(spark, f"{path}_graph")
    graph = NeighbourGraph.of(
        distinct_vectors,
        max(WIDTH, 3 * count),
        SEED,
        earlier=version and read_version(spark, version),
    )
    write_table(
        graph.lists, f"{path}_graph", passes=[stats._asdict() for stats in graph.passes]
    )
    return write_table(
        similarity.leading_rows(distinct_vectors, graph.matches, count), path
    )


def vector_norm_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the norms of the stored description embeddings, to check that they have unit length."""
    norms_df = read_input_table(spark, tables, "description_vectors").select(
        vectors.length("embedding").alias("length")
    )
    return norms_df.selectExpr(
        "count(length) AS vectors",
        "count_if(length IS NULL) AS null_vectors",
        "count_if(length = 0) AS zero_vectors",
        "avg(length) AS mean_length",
        "var_pop(length) AS variance_length",
    )


def svd_variance_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the individual and cumulative explained variance ratio of each SVD component."""
    moments = matrices.compute_moments(
        _load_nonzero_embeddings(spark, tables), "embedding"
    )
    curve = [(None, None)] * (len(moments.mean) or DIMENSIONS)
    if moments.varies:
        variance_ratios = matrices.explained_variance_ratios(moments)
        curve = (
            np.column_stack([variance_ratios, np.cumsum(variance_ratios)])
            .round(_DECIMALS)
            .tolist()
        )
    rows = [(component, *point) for component, point in enumerate(curve, 1)]
    return create_local_table(
        spark, rows, "component int, variance_share double, cumulative_share double"
    )


def pca_by_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Project the embeddings onto the fewest principal components that explain over 95% of the variance."""
    embeddings_df = _load_nonzero_embeddings(spark, tables)
    pca_df = fit_and_save(
        PrincipalComponents(inputCol="embedding", outputCol="scores"), embeddings_df
    ).transform(embeddings_df)
    return pca_df.select(
        "row_id",
        size("scores").alias("components"),
        "scores",
        vectors.length("scores").alias("score_length"),
    )


def similarity_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and standard deviation of the similarity matrix in one pass, without materializing it."""
    moments = similarity.similarity_moments(
        read_input_table(spark, tables, "description_vectors")
    )
    return create_local_table(
        spark,
        [moments],
        "vectors bigint, mean_similarity double, std_similarity double",
    )


def similarity_tail_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the fraction of pairs above each similarity threshold, assuming a normal distribution."""
    _, mean, stddev = similarity.similarity_moments(
        read_input_table(spark, tables, "description_vectors")
    )
    curve = [
        (
            step,
            step / 100,
            (
                math.erfc((step / 100 - mean) / stddev / math.sqrt(2)) / 2
                if stddev
                else None
            ),
        )
        for step in range(1, 101)
    ]
    return create_local_table(
        spark, curve, "step int, threshold double, share_above double"
    )


def similar_description_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find all description pairs with similarity above `CLOSE_SIMILARITY`, using exact search."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    pairs_df = similarity.find_similar_pairs(
        distinct_vectors,
        _build_exact_threshold_tiling(distinct_vectors, CLOSE_SIMILARITY),
        CLOSE_SIMILARITY,
    )
    distance = vectors.cosine_distance(col("similarity"))
    return pairs_df.withColumns(
        {
            "similarity": F.round("similarity", _DECIMALS),
            "distance": F.round(distance, _DECIMALS),
        }
    )


def similar_description_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find similar pairs among groups of identical descriptions, so duplicated adverts do not multiply the output.

    Each group is identified by its minimum `row_id`, and is paired with itself if it has more than one row.
    """
    matches_df = similarity.find_matching_vectors(
        _build_exact_threshold_tiling(
            _load_distinct_vectors(spark, tables), CLOSE_SIMILARITY
        ),
        CLOSE_SIMILARITY,
    )
    return matches_df.filter("vector_id < other_id OR copies > 1").selectExpr(
        "vector_id AS group_a",
        "other_id AS group_b",
        "copies AS rows_a",
        "other_copies AS rows_b",
        f"round(similarity, {_DECIMALS}) AS similarity",
    )


def similar_pairs_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find similar pairs approximately, by comparing only nearby vectors. Exact duplicates are always found."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    tiling = nearby_tiling(
        distinct_vectors, _PAIR_RECALL, _CALIBRATION_MATCHES, CLOSE_SIMILARITY, SEED
    )
    return similarity.find_similar_pairs(distinct_vectors, tiling, CLOSE_SIMILARITY)


def _count_neighbours_by_threshold(
    distinct_vectors: DistinctVectors, tiling: Tiling
) -> DataFrame:
    counts_df = similarity.neighbour_counts(
        distinct_vectors, tiling, [percent / 100 for percent in THRESHOLD_PERCENTS]
    )
    count_exprs = [
        f"counts[{index}] AS above_{percent}"
        for index, percent in enumerate(THRESHOLD_PERCENTS)
    ]
    return counts_df.selectExpr("row_id", *count_exprs)


def neighbour_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each description's neighbours, including itself, at each of four similarity thresholds."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    return _count_neighbours_by_threshold(
        distinct_vectors,
        _build_exact_threshold_tiling(distinct_vectors, min(THRESHOLD_PERCENTS) / 100),
    )


def similarity_pruning_gains(spark: SparkSession, tables: str) -> DataFrame:
    """Report the multiplications that pruning saves in exact search at each threshold, to estimate run cost."""
    tiling = _load_distinct_vectors(spark, tables).complete_tiling()
    reports = {
        percent: ScreenedTiling.of(tiling, percent / 100).work()
        for percent in THRESHOLD_PERCENTS
    }
    labelled_dfs = (
        df.select(lit(percent).alias("threshold_percent"), "*")
        for percent, df in reports.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def neighbour_counts_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each description's neighbour counts by comparing only nearby vectors. Never overcounts."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    tiling = nearby_tiling(
        distinct_vectors,
        _PAIR_RECALL,
        _CALIBRATION_MATCHES,
        min(THRESHOLD_PERCENTS) / 100,
        SEED,
    )
    return _count_neighbours_by_threshold(distinct_vectors, tiling)


def neighbour_count_boxplots(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of the neighbour counts at each threshold, to help choose a threshold."""
    map_entries = ", ".join(
        f"{percent}, above_{percent}" for percent in THRESHOLD_PERCENTS
    )
    counts_df = neighbour_counts(spark, tables).selectExpr(
        f"explode(map({map_entries})) AS (threshold_percent, neighbours)"
    )
    thresholds_df = create_local_table(
        spark, zip(THRESHOLD_PERCENTS), "threshold_percent int"
    )
    stats_df = quantiles.boxplot_stats(counts_df, ["threshold_percent"], "neighbours")
    return thresholds_df.join(stats_df, "threshold_percent", "left").selectExpr(
        "threshold_percent",
        "mean",
        *quantiles.QUARTILES,
        "whisker_low",
        "whisker_high",
        "bigint(maximum) AS maximum",
        "zeroifnull(outliers_low + outliers_high) AS outliers",
    )


def nearest_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten most similar descriptions for each listing, using exact search."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    return similarity.find_nearest_neighbours(
        distinct_vectors, distinct_vectors.complete_tiling(), NEIGHBOURS
    )


def farthest_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten farthest descriptions by cosine distance for each listing, using exact search."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    farthest_df = similarity.find_farthest_rows(
        distinct_vectors, distinct_vectors.complete_tiling(), NEIGHBOURS
    )
    return farthest_df.withColumn("distance", F.round("distance", _DECIMALS))


def nearest_descriptions_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each description by comparing only nearby vectors."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    tiling = nearby_tiling(distinct_vectors, _NEIGHBOUR_RECALL, NEIGHBOURS, seed=SEED)
    return similarity.find_nearest_neighbours(distinct_vectors, tiling, NEIGHBOURS)


def nearest_descriptions_by_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each description using a k-NN graph, in roughly linear time."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    return similarity.leading_rows(
        distinct_vectors,
        NeighbourGraph.of(distinct_vectors, seed=SEED).matches,
        NEIGHBOURS,
    )


def neighbour_graph_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Report comparisons and new edges per distinct vector for each graph search iteration, to size larger runs."""
    distinct_vectors = _load_distinct_vectors(spark, tables)
    iterations = enumerate(NeighbourGraph.of(distinct_vectors, seed=SEED).passes, 1)
    rows = [
        (
            iteration,
            distinct_vectors.count,
            *(total / max(distinct_vectors.count, 1) for total in stats),
        )
        for iteration, stats in iterations
    ]
    return create_local_table(
        spark,
        rows,
        "pass int, vectors bigint, comparisons_each double, new_links_each double",
    )


def similar_to_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most similar descriptions for each of two sample listings, to spot-check the embeddings."""
    matches_df = checkpoint_dataframe(
        find_neighbours_at_positions(
            _load_nonzero_embeddings(spark, tables), SPOT_CHECK_POSITIONS
        )
    )
    is_match = col("row_id").isin([match.row_id for match in matches_df.collect()])
    descriptions_df = (
        read_input_table(spark, tables, "past_listings")
        .filter(is_match)
        .select("row_id", "description")
    )
    return matches_df.join(descriptions_df, "row_id", "left").select(
        *matches_df.columns, "description"
    )


def strided_similarity_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample the similarity matrix for a heatmap, using a row and column stride of at least ten."""
    return build_similarity_heatmap(_load_nonzero_embeddings(spark, tables))
