"""Explode shapes into vertex or edge tables, and reassemble them. A layer stores its geometry in `polygons`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from rentlens.functions.geometry import point

VERTEX_POSITION = ("polygon_no", "ring_no", "vertex_no")


def attributes(layer: DataFrame) -> list[str]:
    """Return the names of a layer's non-geometry columns."""
    return [name for name in layer.columns if name != "polygons"]


def explode_vertices(layer: DataFrame) -> DataFrame:
    """Return one row per vertex, with the shape's attributes, the polygon, ring and vertex indices, `x` and `y`."""
    attribute_cols = attributes(layer)
    return (
        layer.select(
            *attribute_cols, posexplode("polygons").alias("polygon_no", "rings")
        )
        .select(
            *attribute_cols, "polygon_no", posexplode("rings").alias("ring_no", "ring")
        )
        .select(
            *attribute_cols,
            "polygon_no",
            "ring_no",
            posexplode("ring").alias("vertex_no", "vertex"),
        )
        .select(*attribute_cols, *VERTEX_POSITION, "vertex.x", "vertex.y")
    )


def assemble_polygons(vertices: DataFrame) -> DataFrame:
    """Rebuild shapes from the output of `explode_vertices`. The attributes must uniquely identify each shape."""
    attribute_cols = [
        name for name in vertices.columns if name not in (*VERTEX_POSITION, "x", "y")
    ]

    def collect_sorted(index_col: str) -> Column:
        return sort_array(collect_list(struct(index_col, "polygons")))[
            "polygons"
        ].alias("polygons")

    points = vertices.select(
        *attribute_cols, *VERTEX_POSITION, point(col("x"), col("y")).alias("polygons")
    )
    return (
        points.groupBy(*attribute_cols, "polygon_no", "ring_no")
        .agg(collect_sorted("vertex_no"))
        .groupBy(*attribute_cols, "polygon_no")
        .agg(collect_sorted("ring_no"))
        .groupBy(*attribute_cols)
        .agg(collect_sorted("polygon_no"))
    )


def edges(layer: DataFrame) -> DataFrame:
    """Return one row per edge, with the shape's attributes, `polygon_no`, and endpoints (`x1`, `y1`) and (`x2`, `y2`).

    Endpoints are ordered so that `y1 <= y2`. Adjacent shapes therefore perform identical floating-point arithmetic
    on a shared boundary, and rounding cannot leave a gap between them.
    """
    id_cols = [*attributes(layer), "polygon_no"]
    vertex_pairs_sql = "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)"
    return (
        layer.select("*", posexplode("polygons").alias("polygon_no", "rings"))
        .select(*id_cols, explode("rings").alias("ring"))
        .filter(size("ring") > 1)
        .selectExpr(*id_cols, vertex_pairs_sql)
        .selectExpr(
            *id_cols,
            "if(a.y <= b.y, a.x, b.x) AS x1",
            "least(a.y, b.y) AS y1",
            "if(a.y <= b.y, b.x, a.x) AS x2",
            "greatest(a.y, b.y) AS y2",
        )
    )
