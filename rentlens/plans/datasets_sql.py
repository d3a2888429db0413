"""The queries of `datasets` that have one right answer, in DuckDB SQL."""

from rentlens.schemas import CATEGORICAL_FEATURES, DISTANCE_FEATURES

POSITION_FEATURES = """
    SELECT row_id, angle_from_center, (latitude - 51.5072) / 0.18 AS latitude_scaled,
           (longitude + 0.1276) / 0.35 AS longitude_scaled, sin(angle_from_center) AS sin_angle,
           cos(angle_from_center) AS cos_angle, (price > 8000)::INTEGER AS is_luxury
    FROM past_listings
"""

_LEVEL_NUMBERS = " UNION ALL ".join(
    f"SELECT row_id, {at} AS feature, dense_rank() OVER (ORDER BY {name} NULLS LAST) AS level FROM past_listings"
    for at, name in enumerate(CATEGORICAL_FEATURES)
)

ONE_HOT_ENCODE = f"""
    WITH indicators AS (
        SELECT row_id, (dense_rank() OVER (ORDER BY feature, level) - 1)::INTEGER AS number
        FROM ({_LEVEL_NUMBERS}) WHERE level > 1
    )
    SELECT row_id, (SELECT count(DISTINCT number) FROM indicators)::INTEGER AS width,
           coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS ones
    FROM past_listings LEFT JOIN indicators USING (row_id) GROUP BY row_id
"""

_SCALED_DISTANCES = ", ".join(
    f"({name} - min({name}) OVER ()) / coalesce(nullif(max({name}) OVER () - min({name}) OVER (), 0), 1) AS {name}"
    for name in DISTANCE_FEATURES
)

MIN_MAX_SCALE = f"SELECT row_id, {_SCALED_DISTANCES} FROM past_listings"

_PRECEDING_ROWS_WINDOW = "ORDER BY coalesce(place, 1e18) RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
_TARGET_ENCODING_COLUMNS = ", ".join(
    f"""(coalesce(sum(price) OVER (PARTITION BY {name} {_PRECEDING_ROWS_WINDOW}), 0) + prior)
        / (count(*) OVER (PARTITION BY {name} {_PRECEDING_ROWS_WINDOW}) + 1) AS {name}_rent"""
    for name in (*CATEGORICAL_FEATURES, "site")
)

# The order of the training rows is the job's own choice, so this takes `split` and `place` from a table `places`.
ORDERED_TARGET_ENCODINGS = f"""
    SELECT row_id, split, place, price, prior, {_TARGET_ENCODING_COLUMNS}
    FROM (
        SELECT * REPLACE (coalesce(let_type, 'not_specified') AS let_type,
                          coalesce(furnish_type, 'uknown') AS furnish_type),
               [latitude, longitude] AS site, avg(price) OVER ({_PRECEDING_ROWS_WINDOW}) AS prior
        FROM past_listings JOIN (SELECT row_id, split, place FROM places) USING (row_id)
    )
"""
