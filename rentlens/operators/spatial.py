"""Point-in-polygon joins as equi-joins on square tiles.

A layer is split into one row per shape and tile. An interior tile stores no geometry and matches without
further tests. A boundary tile stores only the edges that may intersect it, plus the precomputed crossings
of an eastward ray with the rest of the shape. Each point is therefore tested against only a few edges,
however detailed the shape, and matches each shape at most once, so no deduplication is needed.

Each shape is assigned one of a few tile sizes. A point is looked up once per size.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lead,
    lit,
    log2,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rentlens.operators import shapes
from rentlens.operators.formulas import derive_columns
from rentlens.operators.lookups import Lookup
from rentlens.session import checkpoint_dataframe

_TILES_PER_VERTEX = 2
# Tile sizes are quantized in steps of this many doublings, so that similarly sized shapes share a tile size.
_DOUBLINGS_PER_STEP = 4
_SHAPE_TILE_KEYS = ("_size", "_tile_x", "_tile_y")
_POINT_TILE_KEYS = ("_scale", "_column", "_row")

# Positive if the point (_x, _y) lies west of the upward edge e, and 0 if it is collinear with e.
_EDGE_ORIENTATION_SQL = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"
_SHAPE_CONTAINS_POINT_SQL = f"""
    _borders IS NULL OR exists(_borders, border ->
        aggregate(border.edges, border.crossings, (crossings, e) -> crossings
            + if(e.y1 <= _y AND _y < e.y2 AND {_EDGE_ORIENTATION_SQL} > 0, 1, 0)
            + if(e.leaves_at <= _y, 1, 0)) % 2 = 1
        OR exists(border.edges, e ->
            e.y1 <= _y AND _y <= e.y2 AND least(e.x1, e.x2) <= _x AND _x <= greatest(e.x1, e.x2) AND {_EDGE_ORIENTATION_SQL} = 0))
"""


@dataclass(frozen=True)
class TiledLayer:
    """A polygon layer indexed for point-in-polygon joins. A shape includes its boundary and excludes its holes."""

    layer: DataFrame
    tiles: Lookup
    tile_sizes: list[float]
    attributes: list[str]

    @classmethod
    def of(cls, layer: DataFrame) -> "TiledLayer":
        """Build the tile index for a layer whose `_size` column gives each shape's tile size."""
        attribute_cols = shapes.attributes(layer)
        is_boundary = col("edges").isNotNull()
        borders = when(
            every(is_boundary), collect_list(struct("crossings", "edges"))
        ).alias("_borders")
        tiles = Lookup.of(
            _polygon_tiles(layer)
            .groupBy(*attribute_cols, "_tile_y", "_tile_x")
            .agg(borders),
            _SHAPE_TILE_KEYS,
        )
        sizes = sorted(
            size for (size,) in tiles.rows.select("_size").distinct().collect()
        )
        return cls(
            layer,
            tiles,
            sizes or [1.0],
            [name for name in attribute_cols if name != "_size"],
        )

    def join(
        self,
        points: DataFrame,
        how: str = "inner",
        x: str = "longitude",
        y: str = "latitude",
    ) -> DataFrame:
        """Return one row per point and containing shape, with the shape's attributes. Supports streaming input.

        With `how="left"`, a point that is in no shape or has no coordinates yields one row with null attributes.
        """
        contains_point = expr(_SHAPE_CONTAINS_POINT_SQL)
        output_cols = [*points.columns, *self.attributes]
        if how == "inner" or len(self.tile_sizes) == 1:
            return self.tiles.join(
                _assign_multiscale_tiles(points, x, y, self.tile_sizes),
                _POINT_TILE_KEYS,
                how,
                contains_point,
            ).select(output_cols)
        if self.tiles.is_small:
            return self._left_join_in_one_scan(points, x, y).select(output_cols)

        def drop_matched(remaining: DataFrame, size: float) -> DataFrame:
            return self.tiles.join(
                _assign_multiscale_tiles(remaining, x, y, [size]),
                _POINT_TILE_KEYS,
                "left_anti",
                contains_point,
            ).select(points.columns)

        unmatched = reduce(drop_matched, self.tile_sizes, points)
        return self.join(points, "inner", x, y).unionByName(
            unmatched, allowMissingColumns=True
        )

    def _left_join_in_one_scan(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Explode each point into a row per tile size plus a fallback row, which is dropped if any shape matches.

        All rows pass through every join, which is cheap only when the tiles are broadcast.
        """
        contains_point = expr(_SHAPE_CONTAINS_POINT_SQL)
        is_fallback = col("_own_size").isNull()
        exploded = points.withColumn(
            "_own_size", explode(lit([*self.tile_sizes, None]))
        )
        for size in self.tile_sizes:
            with_fallback_tiles = _assign_points_to_tiles(
                when(is_fallback, size), exploded, x, y
            )
            exploded = self.tiles.join(
                with_fallback_tiles, _POINT_TILE_KEYS, "left_anti", contains_point
            ).select(exploded.columns)
        flagged_tiles = replace(
            self.tiles, rows=self.tiles.rows.withColumn("_held", lit(True))
        )
        joined = flagged_tiles.join(
            _assign_points_to_tiles(col("_own_size"), exploded, x, y),
            _POINT_TILE_KEYS,
            "left",
            contains_point,
        )
        return joined.filter(is_fallback | col("_held"))

    def count_points(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Return the attributes of each shape that contains points, with the point count as `points`.

        Points are pre-aggregated by location and by tile, so only locations in boundary tiles are tested individually.
        """
        location_counts = checkpoint_dataframe(
            points.groupBy(x, y).agg(count("*").alias("points"))
        )
        refined_layer = self.fitted_to(location_counts, x, y)
        locations = _assign_multiscale_tiles(
            location_counts, x, y, refined_layer.tile_sizes
        )
        tiles = refined_layer.tiles.side
        tile_counts = locations.groupBy(*_POINT_TILE_KEYS).agg(
            F.sum("points").alias("points")
        )
        interior_matches = tile_counts.join(
            tiles.filter("_borders IS NULL"), _tile_join_condition()
        )
        boundary_matches = locations.join(
            tiles.filter("_borders IS NOT NULL"),
            _tile_join_condition() & expr(_SHAPE_CONTAINS_POINT_SQL),
        )
        counts = interior_matches.select(*self.attributes, "points").union(
            boundary_matches.select(*self.attributes, "points")
        )
        return counts.groupBy(*self.attributes).agg(F.sum("points").alias("points"))

    def border_loads(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Count each shape's `tiles` and `candidates`, the points that must be tested against its edges."""
        tile_counts = (
            _assign_multiscale_tiles(points, x, y, self.tile_sizes)
            .groupBy(*_POINT_TILE_KEYS)
            .agg(count("*").alias("_points"))
        )
        candidates = zeroifnull(
            F.sum(when(col("_borders").isNotNull(), col("_points")))
        ).alias("candidates")
        tiles_with_counts = tile_counts.join(
            self.tiles.side, _tile_join_condition(), "right"
        )
        return tiles_with_counts.groupBy(*self.attributes).agg(
            count("*").alias("tiles"), candidates
        )

    def fitted_to(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> "TiledLayer":
        """Return this layer with smaller tiles for shapes that have many of `points` in their boundary tiles."""
        # Halving the tile size halves the candidates and up to quadruples the tiles, so they balance at a cube root.
        halvings = floor(log2(greatest(col("candidates") / col("tiles"), lit(1))) / 3)
        shape_key = struct(*self.attributes).alias("_shape")
        shape_halvings = self.border_loads(points, x, y).select(
            shape_key, halvings.alias("_halvings")
        )
        shapes_to_refine = checkpoint_dataframe(shape_halvings.filter("_halvings > 0"))
        if shapes_to_refine.isEmpty():
            return self
        layer = self.layer.join(
            shapes_to_refine, struct(*self.attributes) == col("_shape"), "left"
        )
        size = col("_size") / F.pow(lit(2), zeroifnull("_halvings"))
        return TiledLayer.of(
            layer.withColumn("_size", size).drop("_shape", "_halvings")
        )


def _assign_multiscale_tiles(
    points: DataFrame, x: str, y: str, sizes: list[float]
) -> DataFrame:
    return _assign_points_to_tiles(
        explode(lit(sizes)) if len(sizes) > 1 else lit(sizes[0]), points, x, y
    )


def _assign_points_to_tiles(
    size: Column, points: DataFrame, x: str, y: str
) -> DataFrame:
    with_scale = points.withColumn("_scale", size)
    return derive_columns(
        with_scale,
        {
            "_x": x,
            "_y": y,
            "_column": f"floor({x} / _scale)",
            "_row": f"floor({y} / _scale)",
        },
    )


def _tile_join_condition() -> Column:
    return expr("_scale = _size AND _column = _tile_x AND _row = _tile_y")


def tile_layer(layer: DataFrame, tile_size: float | None = None) -> TiledLayer:
    """Index a layer whose attributes uniquely identify its shapes. Null shapes match no points.

    `tile_size` affects performance only. By default each shape gets about as many tiles as it has edges.
    """
    return TiledLayer.of(
        layer.withColumn(
            "_size",
            lit(float(tile_size)) if tile_size else _choose_shape_tile_size(layer),
        )
    )


def _choose_shape_tile_size(layer: DataFrame) -> Column:
    """Return each shape's ideal tile size, rounded to a whole number of steps from the layer's median."""
    ring_area_sql = "(pow(array_max(ring.x) - array_min(ring.x), 2) + pow(array_max(ring.y) - array_min(ring.y), 2)) / 2"
    area = expr(
        f"aggregate(flatten(polygons), 0D, (area, ring) -> area + {ring_area_sql})"
    )
    log_size = (
        log2(try_divide(area, F.size(flatten(flatten("polygons"))) * _TILES_PER_VERTEX))
        / 2
    )
    median_log_size = round(layer.agg(percentile_approx(log_size, 0.5)).first()[0] or 0)
    # Each extra tile size costs another lookup per point, which is not worthwhile for shapes close to the median.
    is_outlier = F.abs(log_size - median_log_size) >= _DOUBLINGS_PER_STEP - 1
    steps = when(
        is_outlier, F.round((log_size - median_log_size) / _DOUBLINGS_PER_STEP)
    ).otherwise(0)
    return F.pow(lit(2), median_log_size + _DOUBLINGS_PER_STEP * steps)


def _polygon_tiles(layer: DataFrame) -> DataFrame:
    """Return each polygon's boundary tiles with their `edges` and `crossings`, and its interior tiles with null edges.

    A ray from a point can cross the edges in its own tile and those entirely east of it in the same tile
    row. The latter form chains, and a chain's crossing parity depends only on its endpoints. A chain ends
    below the row, which `crossings` counts; above it, where no ray reaches; or at the y coordinate
    `leaves_at`, where it connects to an edge that exits the tile to the east.
    """
    attribute_cols = shapes.attributes(layer)
    tile_row_keys = [*attribute_cols, "polygon_no", "_tile_y"]
    edge_tiles = derive_columns(
        shapes.edges(layer),
        {
            "_west": "floor(least(x1, x2) / _size)",
            "_east": "floor(greatest(x1, x2) / _size)",
            "_south": "floor(y1 / _size)",
            "_east_y": "if(x1 > x2, y1, y2)",
        },
        {"_tile_y": "explode(sequence(_south, floor(y2 / _size)))"},
        {"_tile_x": "explode(sequence(_west, _east))"},
        {
            "leaves_at": "if(_east > _tile_x AND floor(_east_y / _size) = _tile_y, _east_y, NULL)"
        },
    )
    boundary_tiles = (
        edge_tiles.repartition(*attribute_cols, "_tile_y")
        .groupBy(*tile_row_keys, "_tile_x")
        .agg(
            collect_list(struct("x1", "y1", "x2", "y2", "leaves_at")).alias("edges"),
            expr("count_if(_tile_x = _west AND _south < _tile_y)").alias("_from_below"),
        )
    )
    east_to_west_window = Window.partitionBy(*tile_row_keys).orderBy(desc("_tile_x"))
    with_running_crossings = boundary_tiles.withColumns(
        {
            "_passed": F.sum("_from_below").over(east_to_west_window),
            "_next": lead("_tile_x").over(east_to_west_window),
        }
    )
    return derive_columns(
        with_running_crossings.withColumnRenamed("_tile_x", "_border_x"),
        {
            "_tile_x": "explode(sequence(if(_passed % 2 = 1, _next + 1, _border_x), _border_x))"
        },
        {
            "crossings": "_passed - _from_below",
            "edges": "if(_tile_x = _border_x, edges, NULL)",
        },
    )
