"""Geodesic distances on the WGS 84 ellipsoid, and reprojection from the British National Grid to WGS 84.

Both are chains of plain column projections, so they benefit from code generation and work in batch and streaming.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rentlens.functions.geometry import is_valid_coordinate
from rentlens.operators import shapes
from rentlens.operators.formulas import derive_columns

METRES_PER_MILE = 1609.344

# Semi-major and semi-minor axes of the two ellipsoids, in metres.
WGS84_AXES = (6378137.0, 6378137.0 * (1 - 1 / 298.257223563))
AIRY_AXES = (6377563.396, 6356256.909)

# The National Grid (EPSG:27700): true origin in degrees, central scale factor, and false easting and northing.
GRID_ORIGIN = (49.0, -2.0)
GRID_SCALE = 0.9996012717
GRID_FALSE_ORIGIN = (400_000.0, -100_000.0)

# Position-vector Helmert transformation from the grid's datum to WGS 84: metres, arc seconds, parts per million.
HELMERT_TRANSLATION = (446.448, -125.157, 542.060)
HELMERT_ROTATION = (0.150, 0.247, 0.842)
HELMERT_SCALE = -20.489

# Vincenty (1975): the great circle on the auxiliary sphere for a trial longitude difference `_turn`.
_GREAT_CIRCLE_STEPS = (
    {"_east": "_cos_u * sin(_turn)", "_ahead": "_cos_u * cos(_turn)"},
    {
        "_sin_arc": "greatest(sqrt(_east * _east + pow({cos_u} * _sin_u - {sin_u} * _ahead, 2)), 1e-100)",
        "_cos_arc": "{sin_u} * _sin_u + {cos_u} * _ahead",
    },
    {"_arc": "atan2(_sin_arc, _cos_arc)", "_sin_az": "{cos_u} * _east / _sin_arc"},
)
_NEWTON_STEP = {
    "_turn": """_turn + {f} * _sin_az * _arc / greatest(0.5D, 1 - {f} * (_sin_az * _sin_az
                + {cos_u} * _arc / _sin_arc * (_ahead - _sin_az * _sin_az * _cos_arc / {cos_u})))"""
}
# The trial geodesic leaves a small longitude residual, `_miss`. By Clairaut's relation the distance grows by
# major * _sin_az per radian of residual. This correction replaces further iterations and keeps the code compact.
_ARC_LENGTH_STEPS = (
    {"_cos2_az": "greatest(1 - _sin_az * _sin_az, 1e-30)"},
    {
        "_cos_mid": "_cos_arc - 2 * {sin_u} * _sin_u / _cos2_az",
        "_c": "{f} / 16 * _cos2_az * (4 + {f} * (4 - 3 * _cos2_az))",
        "_k": "1 - 2 / (sqrt(1 + _cos2_az * {second_e2}) + 1)",
    },
    {
        "_b": "_k * (1 - 0.375D * _k * _k)",
        "_wave": "_cos_arc * (2 * _cos_mid * _cos_mid - 1)",
    },
    {
        "_miss": "_true_turn - _turn + (1 - _c) * {f} * _sin_az * (_arc + _c * _sin_arc * (_cos_mid + _c * _wave))"
    },
    {
        "_metres": """{minor} * (1 + _k * _k / 4) / (1 - _k) * (_arc - _b * _sin_arc * (_cos_mid + _b / 4 * (
                        _wave - _b / 6 * _cos_mid * (4 * _sin_arc * _sin_arc - 3) * (4 * _cos_mid * _cos_mid - 3))))
                      + {major} * _sin_az * _miss"""
    },
)

# Inverse transverse Mercator projection using the Krueger series, which needs no iteration.
_GRID_TO_AIRY_STEPS = (
    {
        "_xi": "(y - {false_north}) / {radius} + {origin_xi}",
        "_eta": "(x - {false_east}) / {radius}",
    },
    {
        "_xi": "_xi - {b1} * sin(2 * _xi) * cosh(2 * _eta) - {b2} * sin(4 * _xi) * cosh(4 * _eta)"
        " - {b3} * sin(6 * _xi) * cosh(6 * _eta)",
        "_eta": "_eta - {b1} * cos(2 * _xi) * sinh(2 * _eta) - {b2} * cos(4 * _xi) * sinh(4 * _eta)"
        " - {b3} * cos(6 * _xi) * sinh(6 * _eta)",
    },
    {
        "_chi": "asin(sin(_xi) / cosh(_eta))",
        "_lon": "{origin_lon} + atan2(sinh(_eta), cos(_xi))",
    },
    {
        "_lat": "_chi + {d1} * sin(2 * _chi) + {d2} * sin(4 * _chi) + {d3} * sin(6 * _chi) + {d4} * sin(8 * _chi)"
    },
)
# Convert to geocentric (ECEF) coordinates, apply the datum shift, and convert back to degrees with Bowring's formula.
_AIRY_TO_WGS84_STEPS = (
    {"_normal": "{airy_major} / sqrt(1 - {airy_e2} * pow(sin(_lat), 2))"},
    {
        "_x": "_normal * cos(_lat) * cos(_lon)",
        "_y": "_normal * cos(_lat) * sin(_lon)",
        "_z": "_normal * (1 - {airy_e2}) * sin(_lat)",
    },
    {
        "_x": "{tx} + {scale} * (_x - {rz} * _y + {ry} * _z)",
        "_y": "{ty} + {scale} * ({rz} * _x + _y - {rx} * _z)",
        "_z": "{tz} + {scale} * ({rx} * _y - {ry} * _x + _z)",
    },
    {"_p": "sqrt(_x * _x + _y * _y)"},
    {"_u": "atan2(_z * {major}, _p * {minor})"},
    {
        "x": "degrees(atan2(_y, _x))",
        "y": "degrees(atan2(_z + {focus2} / {minor} * pow(sin(_u), 3), _p - {focus2} / {major} * pow(cos(_u), 3)))",
    },
)


def with_geodesic_miles(
    points: DataFrame, origin: tuple[float, float], output_col: str
) -> DataFrame:
    """Add the geodesic distance in miles from `origin` (latitude, longitude) to each row's `latitude`, `longitude`.

    It is null for missing or invalid coordinates, and unreliable within a degree or two of the antipode.
    """
    major, minor = WGS84_AXES
    origin_latitude, origin_longitude = origin
    reduced_latitude = math.atan(
        minor / major * math.tan(math.radians(origin_latitude))
    )
    distances_df = derive_columns(
        points,
        {
            "_u": "atan((1 - {f}) * tan(radians(latitude)))",
            "_true_turn": "radians(longitude - {origin_lon})",
        },
        {"_sin_u": "sin(_u)", "_cos_u": "cos(_u)", "_turn": "_true_turn"},
        *_GREAT_CIRCLE_STEPS,
        _NEWTON_STEP,
        *_GREAT_CIRCLE_STEPS,
        *_ARC_LENGTH_STEPS,
        f=1 - minor / major,
        major=major,
        minor=minor,
        second_e2=(major / minor) ** 2 - 1,
        origin_lon=origin_longitude,
        sin_u=math.sin(reduced_latitude),
        cos_u=math.cos(reduced_latitude),
    )
    latitude = col("latitude")
    longitude = col("longitude")
    at_origin = (latitude == origin_latitude) & (longitude == origin_longitude)
    miles = when(at_origin, 0.0).when(
        is_valid_coordinate(latitude, longitude), col("_metres") / METRES_PER_MILE
    )
    return distances_df.select(*points.columns, miles.alias(output_col))


def reproject_points_to_wgs84(points: DataFrame) -> DataFrame:
    """Convert `x` and `y` from National Grid easting and northing to WGS 84 longitude and latitude."""
    airy_df = derive_columns(points, *_GRID_TO_AIRY_STEPS, **_projection_constants())
    return derive_columns(airy_df, *_AIRY_TO_WGS84_STEPS, **_datum_constants()).select(
        points.columns
    )


def reproject_layer_to_wgs84(layer: DataFrame) -> DataFrame:
    """Reproject the non-null shapes of a National Grid layer to WGS 84. Attributes must uniquely identify a shape."""
    # Shuffling whole shapes is cheaper than shuffling vertices, and reassembling them then needs no further shuffle.
    repartitioned_df = layer.repartition(*shapes.attributes(layer))
    return shapes.assemble_polygons(
        reproject_points_to_wgs84(shapes.explode_vertices(repartitioned_df))
    )


def _projection_constants() -> dict[str, float]:
    major, minor = AIRY_AXES
    n = (major - minor) / (major + minor)
    latitude, longitude = map(math.radians, GRID_ORIGIN)
    rectifying_coeffs = (-3 / 2 * n + 9 / 16 * n**3, 15 / 16 * n**2, -35 / 48 * n**3)
    return {
        "false_east": GRID_FALSE_ORIGIN[0],
        "false_north": GRID_FALSE_ORIGIN[1],
        "radius": GRID_SCALE * major / (1 + n) * (1 + n**2 / 4 + n**4 / 64),
        "origin_xi": latitude
        + sum(
            coeff * math.sin(2 * k * latitude)
            for k, coeff in enumerate(rectifying_coeffs, 1)
        ),
        "origin_lon": longitude,
        "b1": n / 2 - 2 / 3 * n**2 + 37 / 96 * n**3,
        "b2": n**2 / 48 + n**3 / 15,
        "b3": 17 / 480 * n**3,
        "d1": 2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4,
        "d2": 7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4,
        "d3": 56 / 15 * n**3 - 136 / 35 * n**4,
        "d4": 4279 / 630 * n**4,
    }


def _datum_constants() -> dict[str, float]:
    (airy_major, airy_minor), (major, minor) = AIRY_AXES, WGS84_AXES
    rotation = [math.radians(arc_seconds / 3600) for arc_seconds in HELMERT_ROTATION]
    return {
        "airy_major": airy_major,
        "airy_e2": 1 - (airy_minor / airy_major) ** 2,
        "major": major,
        "minor": minor,
        "focus2": major**2 - minor**2,
        "scale": 1 + HELMERT_SCALE * 1e-6,
        **dict(zip(("tx", "ty", "tz"), HELMERT_TRANSLATION, strict=True)),
        **dict(zip(("rx", "ry", "rz"), rotation, strict=True)),
    }
