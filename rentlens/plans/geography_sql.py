"""DuckDB SQL equivalents of the `geography` queries.

They use different algorithms from the Spark jobs: ray casting against whole shapes, pairwise segment
intersection, the Redfearn series for the projection, and iteration where the jobs use closed-form solutions.
"""

from rentlens.plans.sightings_sql import FIRST_SIGHTINGS

_HEX_WIDTH = "(0.0018::DOUBLE * sqrt(3))"
_HEX_ROW_SPACING = "0.0027::DOUBLE"


def _vertices_sql(layer: str, id_column: str) -> str:
    return f"""(
    SELECT shape, polygon_no, ring_no, generate_subscripts(ring, 1) - 1 AS vertex_no, unnest(ring, max_depth := 2)
    FROM (SELECT shape, polygon_no, generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring
          FROM (SELECT {id_column} AS shape, generate_subscripts(polygons, 1) - 1 AS polygon_no, unnest(polygons) AS rings
                FROM {layer}))
    )"""


def _edges_sql(vertices: str) -> str:
    return f"""(
    SELECT shape, polygon_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2 FROM {vertices}
    WINDOW ring AS (PARTITION BY shape, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
    )"""


def _point_in_polygon_sql(points: str, edges: str) -> str:
    """Build SQL that joins each distinct `latitude` and `longitude` in `points` to every `shape` containing it."""
    return f"""(
    SELECT DISTINCT latitude, longitude, shape
    FROM (SELECT DISTINCT latitude, longitude FROM {points})
    JOIN {edges} ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY latitude, longitude, shape, polygon_no
    HAVING count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
                            AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)) % 2 = 1
        OR bool_or(longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1))
    )"""


_BOROUGH_EDGES = _edges_sql(_vertices_sql("boroughs", "borough_id"))
_ZONE_EDGES = _edges_sql(_vertices_sql("fare_zones", "zone_id"))


def borough_lookup_sql(points: str) -> str:
    """Build SQL that looks up the boroughs containing each point in `points`."""
    return f"""(SELECT latitude, longitude, borough_id, name AS borough
                FROM {_point_in_polygon_sql(points, _BOROUGH_EDGES)} JOIN boroughs ON borough_id = shape)"""


def zone_lookup_sql(points: str) -> str:
    """Build SQL that looks up the fare zones containing each point in `points`."""
    return f"""(SELECT latitude, longitude, zone_id, string_split(name, ' ')[-1] AS zone
                FROM {_point_in_polygon_sql(points, _ZONE_EDGES)} JOIN fare_zones ON zone_id = shape)"""


def _candidate_cells_sql(
    source: str, west: str, east: str, south: str, north: str
) -> str:
    """Build SQL that pairs each row with every hex cell (`q`, `r`, centre `cx`, `cy`) in or next to its bounding box."""
    return f"""(
    SELECT *, {_HEX_WIDTH} * (q + r / 2) AS cx, {_HEX_ROW_SPACING} * r AS cy
    FROM (SELECT *, unnest(range(floor({west} / {_HEX_WIDTH} - r / 2)::BIGINT, floor({east} / {_HEX_WIDTH} - r / 2)::BIGINT + 2)
                          )::INTEGER AS q
          FROM (SELECT *, unnest(range(floor({south} / {_HEX_ROW_SPACING})::BIGINT, floor({north} / {_HEX_ROW_SPACING})::BIGINT + 2)
                                )::INTEGER AS r FROM {source}))
    )"""


def cell_lookup_sql(points: str) -> str:
    """Build SQL that looks up the hex cell containing each point in `points`."""
    distinct_points = f"(SELECT DISTINCT latitude, longitude FROM {points})"
    return f"""(
    SELECT latitude, longitude, q, r FROM {_candidate_cells_sql(distinct_points, "longitude", "longitude", "latitude", "latitude")}
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude
                               ORDER BY pow(longitude - cx, 2) + pow(latitude - cy, 2), r, q) = 1
    )"""


def distance_and_bearing_sql(points: str) -> str:
    """Build SQL that computes the distance and bearing from the city centre to each valid point in `points`."""
    return f"""(
    WITH RECURSIVE trials AS (
        SELECT DISTINCT latitude, longitude, 1 / 298.257223563::DOUBLE AS f,
               atan((1 - f) * tan(radians(51.5072))) AS u1, atan((1 - f) * tan(radians(latitude))) AS u2,
               radians(longitude + 0.1276) AS dl, 0 AS step, 0e0 AS arc, 0e0 AS az, 0e0 AS mid, 0e0 AS c, dl AS turn
        FROM {points} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        UNION ALL
        SELECT latitude, longitude, f, u1, u2, dl, step + 1,
               atan2(sqrt(pow(cos(u2) * sin(turn), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn), 2)),
                     sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS s,
               coalesce(cos(u1) * cos(u2) * sin(turn) / nullif(sin(s), 0), 0) AS a,
               cos(s) - 2 * sin(u1) * sin(u2) / (1 - a * a) AS m,
               f / 16 * (1 - a * a) * (4 + f * (4 - 3 * (1 - a * a))) AS k,
               dl + (1 - k) * f * a * (s + k * sin(s) * (m + k * cos(s) * (2 * m * m - 1)))
        FROM trials WHERE step < 20
    ), series AS (
        SELECT *, (1 - az * az) * (1 / pow(1 - f, 2) - 1) AS v,
               1 + v / 16384 * (4096 + v * (-768 + v * (320 - 175 * v))) AS a,
               v / 1024 * (256 + v * (-128 + v * (74 - 47 * v))) AS b
        FROM trials WHERE step = 20
    )
    SELECT latitude, longitude,
           6378137 * (1 - f) * a * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid * mid - 1)
               - b / 6 * mid * (4 * pow(sin(arc), 2) - 3) * (4 * mid * mid - 3)))) / 1609.344 AS distance_to_center,
           atan2(cos(radians(latitude)) * sin(dl), cos(radians(51.5072)) * sin(radians(latitude))
                 - sin(radians(51.5072)) * cos(radians(latitude)) * cos(dl)) AS angle_from_center
    FROM series
    )"""


_NOISE_VERTICES = f"""(
    WITH footpoints AS (
        SELECT *, 6377563.396e0 AS a, 6356256.909e0 AS b, 0.9996012717e0 AS f0, radians(49) AS p0,
               (a - b) / (a + b) AS n, 1 - b * b / (a * a) AS e2, x - 400000 AS e
        FROM {_vertices_sql("noise_contours", "contour_id")}
    ), solved AS (
        SELECT *, list_reduce([p0, 0, 0, 0, 0, 0, 0], lambda p, _: p + (y + 100000 - b * f0 * (
                   (1 + n + 5 / 4 * n * n + 5 / 4 * n * n * n) * (p - p0)
                   - (3 * n + 3 * n * n + 21 / 8 * n * n * n) * sin(p - p0) * cos(p + p0)
                   + 15 / 8 * (n * n + n * n * n) * sin(2 * (p - p0)) * cos(2 * (p + p0))
                   - 35 / 24 * n * n * n * sin(3 * (p - p0)) * cos(3 * (p + p0)))) / (a * f0)) AS foot
        FROM footpoints
    ), airy AS MATERIALIZED (
        SELECT *, tan(foot) AS t, a * f0 / sqrt(1 - e2 * pow(sin(foot), 2)) AS nu,
               nu * (1 - e2) / (1 - e2 * pow(sin(foot), 2)) AS rho,
               foot - t / (2 * rho * nu) * pow(e, 2)
                    + t / (24 * rho * pow(nu, 3)) * (5 + 3 * t * t + (nu / rho - 1) * (1 - 9 * t * t)) * pow(e, 4)
                    - t / (720 * rho * pow(nu, 5)) * (61 + 90 * t * t + 45 * pow(t, 4)) * pow(e, 6) AS lat,
               radians(-2) + (e / nu - (nu / rho + 2 * t * t) / 6 * pow(e / nu, 3)
                              + (5 + 28 * t * t + 24 * pow(t, 4)) / 120 * pow(e / nu, 5)) / cos(foot) AS lon
        FROM solved
    ), shifted AS MATERIALIZED (
        SELECT shape, polygon_no, ring_no, vertex_no, a / sqrt(1 - e2 * pow(sin(lat), 2)) AS normal,
               normal * cos(lat) * cos(lon) AS x0, normal * cos(lat) * sin(lon) AS y0,
               normal * (1 - e2) * sin(lat) AS z0,
               1 - 20.489e-6 AS s, radians(1 / 3600) AS sec,
               446.448 + s * (x0 - 0.842 * sec * y0 + 0.247 * sec * z0) AS x1,
               -125.157 + s * (0.842 * sec * x0 + y0 - 0.150 * sec * z0) AS y1,
               542.060 + s * (-0.247 * sec * x0 + 0.150 * sec * y0 + z0) AS z1
        FROM airy
    )
    SELECT shape, polygon_no, ring_no, vertex_no, degrees(atan2(y1, x1)) AS x,
           degrees(list_reduce([1e0, 0, 0, 0, 0, 0, 0], lambda p, _: atan2(
               z1 + 6.69437999014e-3 * 6378137 * sin(p) / sqrt(1 - 6.69437999014e-3 * pow(sin(p), 2)),
               sqrt(x1 * x1 + y1 * y1)))) AS y
    FROM shifted
)"""

_CITY_BOUNDING_BOX = f"(SELECT min(x) west, max(x) east, min(y) south, max(y) north FROM {_vertices_sql('boroughs', 'borough_id')})"

_CITY_CELLS = f"""(
    WITH centres AS (
        SELECT q, r, cx AS longitude, cy AS latitude FROM {_candidate_cells_sql(_CITY_BOUNDING_BOX, "west", "east", "south", "north")}
    )
    SELECT * FROM centres SEMI JOIN {_point_in_polygon_sql("centres", _BOROUGH_EDGES)} USING (latitude, longitude)
)"""


def _cell_intersections_sql(edges: str) -> str:
    """Build SQL that pairs the cells of the `city` table with the shapes that intersect them."""
    candidate_cells = _candidate_cells_sql(
        "outline",
        "least(x1, x2)",
        "greatest(x1, x2)",
        "least(y1, y2)",
        "greatest(y1, y2)",
    )
    return f"""(
    WITH outline AS MATERIALIZED {edges}, sides AS (
        SELECT *, cx - 0.0018 * sin(k * pi() / 3) AS ux, cy + 0.0018 * cos(k * pi() / 3) AS uy,
               cx - 0.0018 * sin((k + 1) * pi() / 3) AS vx, cy + 0.0018 * cos((k + 1) * pi() / 3) AS vy
        FROM (SELECT *, unnest(range(6)) AS k FROM {candidate_cells})
    )
    SELECT q, r, shape FROM sides GROUP BY q, r, shape, x1, y1, x2, y2
    HAVING bool_and((vx - ux) * (y1 - uy) >= (vy - uy) * (x1 - ux))
        OR bool_or(((vx - ux) * (y1 - uy) > (vy - uy) * (x1 - ux)) <> ((vx - ux) * (y2 - uy) > (vy - uy) * (x2 - ux))
               AND ((x2 - x1) * (uy - y1) > (y2 - y1) * (ux - x1)) <> ((x2 - x1) * (vy - y1) > (y2 - y1) * (vx - x1)))
    UNION SELECT q, r, shape FROM city JOIN {_point_in_polygon_sql("city", "outline")} USING (latitude, longitude)
    )"""


REPROJECT_NOISE_CONTOURS = f"""
    SELECT contour_id, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no, vertex_no::INTEGER AS vertex_no,
           noise_class, x AS longitude, y AS latitude
    FROM {_NOISE_VERTICES} JOIN noise_contours ON contour_id = shape
"""

SWAP_LAYER_AXES = """
    SELECT contour_id, noise_class,
           [[[{'x': vertex.y, 'y': vertex.x} FOR vertex IN ring] FOR ring IN rings] FOR rings IN polygons] AS polygons
    FROM noise_contours
"""

READ_GEOJSON_LAYERS = """
    WITH collections AS (
        SELECT file_name, try(json_extract(decode(file_bytes), '$.features[*]')) AS features
        FROM map_files WHERE ends_with(file_name, '.geojson')
    ), features AS (
        SELECT file_name, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_no, unnest(features) AS feature
        FROM collections
    ), typed AS (
        SELECT *, feature ->> '$.geometry.type' AS geometry_type, feature -> '$.geometry.coordinates' AS numbers,
               CASE geometry_type WHEN 'Polygon' THEN [numbers::DOUBLE[][][]]
                                  WHEN 'MultiPolygon' THEN numbers::DOUBLE[][][][] END AS parts
        FROM features
    )
    SELECT file_name, feature_no, feature ->> '$.properties.name' AS name, geometry_type,
           CASE geometry_type WHEN 'Point' THEN {'x': (numbers::DOUBLE[])[1], 'y': (numbers::DOUBLE[])[2]} END AS point,
           [[[{'x': vertex[1], 'y': vertex[2]} FOR vertex IN ring] FOR ring IN rings] FOR rings IN parts] AS polygons
    FROM typed
"""

LISTINGS_IN_BOROUGHS = f"""
    WITH listings AS {FIRST_SIGHTINGS}
    SELECT id, borough_id, borough, latitude, longitude
    FROM listings LEFT JOIN {borough_lookup_sql("listings")} USING (latitude, longitude)
"""

ASSIGN_FARE_ZONES = f"""
    WITH listings AS {FIRST_SIGHTINGS}
    SELECT id, zone_id, zone, description FROM listings JOIN {zone_lookup_sql("listings")} USING (latitude, longitude)
"""

DISTANCE_AND_BEARING = f"""
    WITH listings AS {FIRST_SIGHTINGS}
    SELECT id, distance_to_center, angle_from_center
    FROM listings LEFT JOIN {distance_and_bearing_sql("listings")} USING (latitude, longitude)
"""

HEX_COVER = f"""
    SELECT q, r, round(cells.longitude, 9) AS longitude, round(cells.latitude, 9) AS latitude,
           [{{'x': round(cells.longitude - 0.0018 * sin(k * pi() / 3), 9),
              'y': round(cells.latitude + 0.0018 * cos(k * pi() / 3), 9)}} FOR k IN range(6)] AS boundary
    FROM {_CITY_CELLS} AS cells
"""

CELL_NOISE_OVERLAPS = f"""
    WITH city AS MATERIALIZED {_CITY_CELLS}
    SELECT q, r, contour_id, noise_class
    FROM city LEFT JOIN {_cell_intersections_sql(_edges_sql(_NOISE_VERTICES))} USING (q, r) LEFT JOIN noise_contours ON contour_id = shape
"""

BUILD_HEX_CELLS = f"""
    WITH city AS MATERIALIZED {_CITY_CELLS}, loudest AS (
        SELECT q, r, max(noise_class) AS noise_class
        FROM {_cell_intersections_sql(_edges_sql(_NOISE_VERTICES))} JOIN noise_contours ON contour_id = shape GROUP BY q, r
    ), lowest AS (
        SELECT q, r, min(name) AS zone_hex
        FROM {_cell_intersections_sql(_ZONE_EDGES)} JOIN fare_zones ON zone_id = shape GROUP BY q, r
    )
    SELECT q, r, coalesce(noise_class, '0') AS noise_class, zone_hex
    FROM city LEFT JOIN loudest USING (q, r) LEFT JOIN lowest USING (q, r)
"""

CELL_MAP_LEVELS = f"""
    WITH cells AS MATERIALIZED ({BUILD_HEX_CELLS})
    SELECT 'noise' AS layer, q, r, level::DOUBLE AS level
    FROM cells JOIN (VALUES ('0', 20), ('50.0-54.9', 50), ('55.0-59.9', 55), ('60.0-64.9', 60), ('70.0-74.9', 70),
                            ('>=75.0', 80)) AS levels(noise_class, level) USING (noise_class)
    UNION ALL
    SELECT 'zone', q, r, CASE WHEN zone_hex = 'Zone 2/3' THEN 2.5
                              WHEN regexp_full_match(zone_hex, 'Zone [1-8]') THEN zone_hex[-1]::DOUBLE END
    FROM cells WHERE zone_hex IS NOT NULL
"""

LOCATION_COVERAGE_AUDIT = f"""
    WITH listings AS {FIRST_SIGHTINGS}
    SELECT listings.latitude IS NOT NULL AND listings.longitude IS NOT NULL AS has_point,
           coalesce(b, 0)::INTEGER AS borough_matches, coalesce(z, 0)::INTEGER AS zone_matches,
           covered IS NOT NULL AS in_grid, count(*) AS listings
    FROM listings
    LEFT JOIN (SELECT latitude, longitude, count(*) b FROM {borough_lookup_sql("listings")} GROUP BY ALL)
        USING (latitude, longitude)
    LEFT JOIN (SELECT latitude, longitude, count(*) z FROM {zone_lookup_sql("listings")} GROUP BY ALL)
        USING (latitude, longitude)
    LEFT JOIN {cell_lookup_sql("listings")} USING (latitude, longitude)
    LEFT JOIN (SELECT q, r, true AS covered FROM {_CITY_CELLS}) USING (q, r)
    GROUP BY ALL
"""

CELL_RENT_MAP = f"""
    WITH listings AS {FIRST_SIGHTINGS}
    SELECT q, r, count(*) AS listings, median(rent::DOUBLE) AS median_rent
    FROM listings JOIN {cell_lookup_sql("listings")} USING (latitude, longitude) SEMI JOIN {_CITY_CELLS} USING (q, r)
    GROUP BY q, r
"""


def _borough_overlaps_sql(layer: str, vertices: str, labels: str) -> str:
    """Build SQL that pairs each borough with a layer's overlapping shapes, by edge intersection or vertex containment."""
    borough_points, layer_points = (
        f"(SELECT shape AS owner, y AS latitude, x AS longitude FROM {source} WHERE vertex_no = 1)"
        for source in (_vertices_sql("boroughs", "borough_id"), "points")
    )
    return f"""(
    WITH points AS MATERIALIZED {vertices}, own AS MATERIALIZED {_BOROUGH_EDGES},
    other AS MATERIALIZED {_edges_sql("points")}, met AS (
        SELECT a.shape AS borough_id, b.shape AS shape_id FROM own a JOIN other b
          ON least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
         AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
        WHERE ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
          AND ((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
        UNION SELECT shape, owner FROM {_point_in_polygon_sql(layer_points, "own")} NATURAL JOIN {layer_points}
        UNION SELECT owner, shape FROM {_point_in_polygon_sql(borough_points, "other")} NATURAL JOIN {borough_points}
    )
    SELECT borough_id, name AS borough, '{layer}' AS layer, shape_id, label
    FROM boroughs LEFT JOIN (FROM met WHERE '{layer}' != 'borough' OR shape_id != borough_id) USING (borough_id)
    LEFT JOIN (SELECT {labels}) AS labels(shape_id, label) USING (shape_id)
    )"""


BOROUGH_LAYER_OVERLAPS = f"""
    {_borough_overlaps_sql("noise", _NOISE_VERTICES, "contour_id, noise_class FROM noise_contours")}
    UNION ALL {_borough_overlaps_sql("zone", _vertices_sql("fare_zones", "zone_id"), "zone_id, name FROM fare_zones")}
    UNION ALL {_borough_overlaps_sql("borough", _vertices_sql("boroughs", "borough_id"), "borough_id, name FROM boroughs")}
"""
