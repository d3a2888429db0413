"""Connected components, computed in memory within a task or distributed over a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from rentlens.llm.frames import with_group_aggregates
from rentlens.sources.scratch import TempTable


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply edges in place to the union-find array `roots`, which maps each node to its component's smallest node."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbour = least(F.min("other"), "node").alias("lowest")
    return with_group_aggregates(links, ["node"], [min_neighbour], spread_by=["other"])


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours_df = _with_min_neighbour(_symmetrise_edges(links)).filter(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "lowest AS other"
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_df = _with_min_neighbour(links).selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
    return relinked_df.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    stats_df = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return stats_df.filter("lowest < node AND degree > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component`, the smallest id it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a star forest. Each
    step is materialised, and the edges of high-degree nodes are spread across tasks to mitigate skew.
    """
    endpoint_cols = links.columns
    links = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    ).filter("node > other")
    current = TempTable(links.distinct(), "links")
    while not _is_star_forest(current.rows):
        for step in (_small_star, _large_star):
            previous = current
            current = TempTable(step(current.rows), "links")
            previous.discard()
    return current.rows.withColumnRenamed("other", "component")
