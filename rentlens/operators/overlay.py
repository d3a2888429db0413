"""Spatial intersection join between two polygon layers, using only equi-joins on tiles.

Two shapes intersect if and only if their boundaries intersect, or one contains a vertex of some ring of the other.
Containment is a point-in-polygon join. For boundaries, each edge is assigned to the tiles it actually crosses and
tested against the other layer's edges in those tiles. Tile size is close to the mean edge extent. Dense tiles are
subdivided to match their own edges, so one layer can mix high-resolution and low-resolution geometries.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    struct,
    transform,
)

from rentlens.operators import shapes
from rentlens.operators.formulas import derive_columns
from rentlens.operators.lookups import Lookup
from rentlens.operators.spatial import tile_layer
from rentlens.session import checkpoint_dataframe, run_concurrently

# Tiles with more candidate edge pairs than this are considered dense and are subdivided where possible.
MAX_PAIRS_PER_TILE = 1 << 14

_TILE = ("_size", "_column", "_row")
_ENDS = ("x1", "y1", "x2", "y2")
# Tolerance as a fraction of the tile size, so intersections exactly on a tile boundary are not lost to rounding.
_TILE_TOLERANCE = 1e-6
_EDGE_EXTENT_SQL = "greatest(abs(x2 - x1), y2 - y1)"


def _tile_range_sql(low: str, high: str, parent: str) -> str:
    """Return SQL for the tile indices between two coordinates, clipped to the `parent` tile (`_parts` per side)."""
    first = f"greatest(floor({low} / _size - {{slack}}), {parent} * _parts)"
    last = f"least(floor({high} / _size + {{slack}}), ({parent} + 1) * _parts - 1)"
    return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"


def _x_at_height_sql(height: str, if_horizontal: str) -> str:
    return f"if(y1 = y2, {if_horizontal}, x1 + (x2 - x1) * least(greatest(({height} * _size - y1) / (y2 - y1), 0), 1))"


_CROSSED_TILE_STEPS = (
    {"_row": _tile_range_sql("y1", "y2", "_row")},
    {
        "_enters": _x_at_height_sql("(_row - {slack})", "x1"),
        "_leaves": _x_at_height_sql("(_row + 1 + {slack})", "x2"),
    },
    {
        "_column": _tile_range_sql(
            "least(_enters, _leaves)", "greatest(_enters, _leaves)", "_column"
        )
    },
)


def _straddles_sql(edge: str, other: str) -> str:
    """Return SQL testing whether the endpoints of `other` straddle or touch the line through `edge`."""
    orientations = (
        f"sign(({edge}x2 - {edge}x1) * ({other}y{end} - {edge}y1) - ({edge}y2 - {edge}y1) * ({other}x{end} - {edge}x1))"
        for end in (1, 2)
    )
    return " * ".join(orientations) + " <= 0"


# The bounding box check handles collinear edges. A shared vertex makes a cross product exactly zero.
_EDGES_INTERSECT_SQL = f"""
    y1 <= _y2 AND _y1 <= y2 AND least(x1, x2) <= greatest(_x1, _x2) AND least(_x1, _x2) <= greatest(x1, x2)
    AND {_straddles_sql("", "_")} AND {_straddles_sql("_", "")}"""


def _choose_tile_size(extent: str) -> Column:
    """Round the mean extent up to a power of two, so that the average edge crosses few tiles."""
    return expr(f"pow(2, ceil(log2(avg({extent}))))")


def _assign_edges_to_tiles(edges: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        derive_columns(edges, *_CROSSED_TILE_STEPS, slack=_TILE_TOLERANCE).select(
            "_left", "_right", *_ENDS, *_TILE
        )
    )


def tile_edges(
    left: DataFrame, right: DataFrame, crowded_pairs: int = MAX_PAIRS_PER_TILE
) -> DataFrame:
    """Return one row per edge and crossed tile for both layers, with shape attributes in `_left` or `_right`."""
    layer_edges = (
        shapes.edges(
            layer.select(struct(*shapes.attributes(layer)).alias(side), "polygons")
        )
        for side, layer in (("_left", left), ("_right", right))
    )
    edges = DataFrame.unionByName(*layer_edges, allowMissingColumns=True).filter(
        f"{_EDGE_EXTENT_SQL} > 0"
    )
    null_parent_tile = dict.fromkeys(
        ("_row", "_column", "_parts"), lit(None).cast("long")
    )
    tile_size = lit(edges.agg(_choose_tile_size(_EDGE_EXTENT_SQL)).first()[0] or 1.0)
    tiled_edges = _assign_edges_to_tiles(
        edges.withColumns({"_size": tile_size, **null_parent_tile})
    )
    finalized_dfs = []
    while True:
        pair_count = count("_left") * count("_right")
        subtile_size = _choose_tile_size(f"least({_EDGE_EXTENT_SQL}, _size)")
        tile_stats = tiled_edges.groupBy(*_TILE).agg(
            pair_count.alias("_pairs"), subtile_size.alias("_finer")
        )
        # Subdividing cannot separate edges that span the whole tile. Salting in the join handles that skew.
        dense_tiles = Lookup.of(
            tile_stats.filter(f"_pairs > {crowded_pairs} AND _finer < _size").drop(
                "_pairs"
            ),
            _TILE,
        )
        if dense_tiles.rows.isEmpty():
            return reduce(DataFrame.union, finalized_dfs, tiled_edges)
        flagged_edges = dense_tiles.join(tiled_edges, _TILE, "left")
        finalized_dfs.append(flagged_edges.filter("_finer IS NULL").drop("_finer"))
        subtile_cols = {
            "_parts": expr("bigint(_size / _finer)"),
            "_size": col("_finer"),
        }
        tiled_edges = _assign_edges_to_tiles(
            flagged_edges.filter("_finer IS NOT NULL").withColumns(subtile_cols)
        )


def _find_boundary_intersections(
    left: DataFrame, right: DataFrame, crowded_pairs: int
) -> DataFrame:
    edges = tile_edges(left, right, crowded_pairs)
    left_edges = edges.filter("_left IS NOT NULL").select(
        "_left", *(col(coord).alias(f"_{coord}") for coord in _ENDS), *_TILE
    )
    right_edges = edges.filter("_right IS NOT NULL").drop("_left")
    return (
        Lookup.of(left_edges, _TILE)
        .join(right_edges, _TILE, "inner", expr(_EDGES_INTERSECT_SQL))
        .select("_left.*", "_right.*")
    )


def _find_vertex_containments(outer: DataFrame, inner: DataFrame) -> DataFrame:
    first_vertex = explode(
        transform(flatten("polygons"), lambda ring: get(ring, 0))
    ).alias("_corner")
    vertices = inner.select(*shapes.attributes(inner), first_vertex)
    return (
        tile_layer(outer).join(vertices, x="_corner.x", y="_corner.y").drop("_corner")
    )


def find_intersecting_pairs(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    crowded_pairs: int = MAX_PAIRS_PER_TILE,
) -> DataFrame:
    """Return the attributes of each distinct pair of intersecting shapes, including shapes that only touch.

    Both layers must have `polygons` in the same coordinate system. Attributes must uniquely identify each shape, and
    their names must differ between layers. Null shapes never match, and a shape inside a hole matches the enclosing
    shape only if they touch. With `how="left"`, each unmatched left shape yields one row with null right attributes.
    Pass the layer with fewer edges as `left`.
    """
    left_cols = shapes.attributes(left)
    right_cols = shapes.attributes(right)
    if how not in ("inner", "left") or set(left_cols) & set(right_cols):
        raise ValueError(
            "The join must be 'inner' or 'left', and the layers' attributes must have different names."
        )
    left, right = checkpoint_dataframe(left), checkpoint_dataframe(right)
    searches = [partial(_find_boundary_intersections, left, right, crowded_pairs)]
    searches += [
        partial(_find_vertex_containments, *layers)
        for layers in ((left, right), (right, left))
    ]
    pairs = reduce(
        DataFrame.unionByName, run_concurrently(left.sparkSession, searches)
    ).distinct()
    if how == "inner":
        return pairs
    # Union in the unmatched rows: a left join could not split the skewed partition of a shape with many matches.
    pairs = checkpoint_dataframe(pairs)
    return pairs.unionByName(
        left.select(left_cols).subtract(pairs.select(left_cols).distinct()),
        allowMissingColumns=True,
    )
