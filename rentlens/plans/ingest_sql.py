"""DuckDB SQL equivalents of the `ingest` queries."""

from rentlens.plans.sightings_sql import (
    FILE_RECORDS,
    FILE_SIGHTINGS,
    SCALAR_COLUMNS,
    deduplicate_by_id_sql,
    parse_price_sql,
)


def landing_upsert_sql(sightings: str) -> str:
    """Build SQL that returns the stored listings after upserting `sightings`."""
    return f"""
    WITH arrived AS (
        SELECT {SCALAR_COLUMNS}, coordinates.latitude, coordinates.longitude,
               nearest_stations[1].name, nearest_stations[2].name, nearest_stations[3].name,
               nearest_stations[1].distance, nearest_stations[2].distance, nearest_stations[3].distance,
               nearest_stations[1].types, nearest_stations[2].types, nearest_stations[3].types
        FROM ({deduplicate_by_id_sql(sightings, "DESC")})
    )
    SELECT * FROM stored_listings WHERE id NOT IN (SELECT id FROM arrived)
    UNION ALL SELECT * FROM arrived
    """


LOAD_SCRAPED_LISTINGS = landing_upsert_sql("raw_listings")

UPSERT_PRICES_INTO_DATABASE = f"SELECT id, {parse_price_sql('price')}::DOUBLE AS price FROM ({LOAD_SCRAPED_LISTINGS})"

READ_LISTING_FILES = f"SELECT * RENAME (batch_file AS file_name) FROM {FILE_SIGHTINGS}"

VALIDATE_LISTING_FILES = rf"""
    SELECT file_name,
           CASE WHEN contains(file_name, '/') OR NOT ends_with(file_name, '.json') THEN 'ignored'
                WHEN body IS NULL OR regexp_full_match(body, '[\t-\r ]*') THEN 'missing'
                WHEN NOT json_valid(body) THEN 'broken'
                WHEN json_type(body) <> 'ARRAY' THEN 'broken'
                WHEN json_array_length(body) = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           count(batch_pos) AS records, count(batch_pos) - count(id) AS records_without_id,
           count(DISTINCT id) AS distinct_ids
    FROM listing_files LEFT JOIN {FILE_SIGHTINGS} ON batch_file = file_name
    GROUP BY file_name, body
"""

LISTING_FIELD_COVERAGE = f"""
    SELECT entry.key AS field, count(DISTINCT file_name) AS files, count(*) AS records,
           count(*) FILTER (entry.type <> 'NULL') AS filled,
           1 - filled / (SELECT count(*) FROM {FILE_RECORDS}) AS missing_share
    FROM {FILE_RECORDS}, json_each(record) AS entry
    GROUP BY field
"""
