"""DuckDB SQL equivalents of the `quality` queries."""

from rentlens.plans.sightings_sql import FIRST_SIGHTINGS, parse_price_sql

INDEX_LISTINGS = f"""
    SELECT id, batch_file, batch_pos, copies, row_number() OVER (ORDER BY batch_file, batch_pos) - 1 AS row_index
    FROM {FIRST_SIGHTINGS} JOIN (SELECT id, count(*) AS copies FROM raw_listings GROUP BY id) USING (id)
"""

LOOKUP_UNDATED_LISTINGS = f"""
    SELECT id, added_on, first_visible_date, let_available_date, listing_update_reason
    FROM {FIRST_SIGHTINGS} WHERE listing_update_date IS NULL AND added_on IS NOT NULL
"""

_STATION_COLUMNS = ", ".join(
    f"nearest_stations[{slot}].{field} AS {prefix}{slot}"
    for field, prefix in (
        ("name", "station_name"),
        ("distance", "distance_to_station"),
        ("types", "station_type"),
    )
    for slot in (1, 2, 3)
)

NULL_PROFILE = f"""
    WITH flat AS (
        SELECT * EXCLUDE (id, batch_file, batch_pos, coordinates, nearest_stations, rent, station_name),
               {_STATION_COLUMNS}
        FROM {FIRST_SIGHTINGS}
    ), total AS (SELECT count(*) AS ids FROM flat)
    SELECT column_name, (FROM total) - filled AS null_count, 1 - filled / (FROM total) AS null_share,
           20 * filled < (FROM total) AS is_sparse, row_number() OVER (ORDER BY filled, column_name)::INTEGER AS place
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM flat) ON COLUMNS(*) INTO NAME column_name VALUE filled)
"""

LISTING_VALUE_COUNTS = f"""
    WITH texts AS (
        SELECT published::VARCHAR AS published, archived::VARCHAR AS archived, sold::VARCHAR AS sold,
               CASE WHEN tags IS NOT NULL THEN coalesce(list_aggregate(tags, 'string_agg', ','), '') END AS tags,
               display_status, let_type, listing_update_reason, trunc(bedrooms)::BIGINT::VARCHAR AS bedrooms,
               trunc(bathrooms)::BIGINT::VARCHAR AS bathrooms,
               CASE WHEN bedrooms IS NULL THEN property_type END AS type_without_bedrooms
        FROM {FIRST_SIGHTINGS}
    )
    SELECT column_name, value, count(*) AS listings, listings / sum(listings) OVER (PARTITION BY column_name) AS share
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY column_name, value
"""

OUTLIER_SHARES = f"""
    WITH counts AS (
        SELECT count(*) AS ids, count(*) FILTER (bedrooms > 8) AS bedrooms_over_8,
               count(*) FILTER (bathrooms > 6) AS bathrooms_over_6,
               count(*) FILTER (nearest_stations[1].distance > 1) AS station_over_1,
               count(*) FILTER (nearest_stations[1].distance > 2) AS station_over_2,
               count(*) FILTER (rent > 10000) AS rent_over_10000, count(*) FILTER (deposit <> 0) AS has_deposit,
               count(*) FILTER (bedrooms IS NULL AND bathrooms IS NULL) AS no_rooms,
               count(*) FILTER (bathrooms IS NULL) AS no_bathrooms,
               count(*) FILTER (council_tax_band IS NULL) AS no_tax_band
        FROM {FIRST_SIGHTINGS}
    )
    SELECT measure, listings, listings / ids AS share
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE ids) INTO NAME measure VALUE listings)
"""

BATCH_SUMMARY = f"""
    SELECT batch_file, count(*) AS loaded_rows, count(DISTINCT batch_pos) AS records,
           count(DISTINCT id) AS distinct_ids,
           count(DISTINCT id) FILTER (batch_file = first_file) AS new_ids, max({parse_price_sql("price")}) AS max_rent
    FROM (SELECT *, min(batch_file) OVER (PARTITION BY id) AS first_file FROM raw_listings)
    GROUP BY batch_file
"""

ADDRESS_PARTS = f"""
    SELECT id, string_split(display_address, ',') AS pieces, len(pieces)::INTEGER AS piece_count FROM {FIRST_SIGHTINGS}
"""
