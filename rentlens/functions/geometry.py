"""Column expressions for points and multipolygons.

A point is `struct<x, y>`. A multipolygon is an array of polygons, a polygon is its exterior ring followed by its
holes, and a ring is a closed array of points.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, struct, transform, when


def point(x: Column, y: Column) -> Column:
    """Build a point struct. For geographic coordinates, x is longitude and y is latitude."""
    return struct(x.alias("x"), y.alias("y"))


def map_vertices(polygons: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to every vertex of a multipolygon, including its holes."""
    return transform(
        polygons, lambda rings: transform(rings, lambda ring: transform(ring, func))
    )


def swap_axes(polygons: Column | str) -> Column:
    """Swap x and y in every vertex of a multipolygon."""
    return map_vertices(polygons, lambda vertex: point(vertex["y"], vertex["x"]))


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are both within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def bearing(origin: tuple[float, float], latitude: Column, longitude: Column) -> Column:
    """Return the initial great-circle bearing from `origin` (lat, lon) in radians: north is 0, east is positive."""
    origin_latitude, origin_longitude = origin
    delta_lon = radians(longitude - origin_longitude)
    cos_lat = cos(radians(latitude))
    # Use coordinate differences so that nearby points keep full precision and the origin itself gives exactly 0.
    correction = (
        2
        * math.sin(math.radians(origin_latitude))
        * cos_lat
        * F.pow(sin(delta_lon / 2), 2)
    )
    north = sin(radians(latitude - origin_latitude)) + correction
    return when(
        is_valid_coordinate(latitude, longitude), atan2(cos_lat * sin(delta_lon), north)
    )
