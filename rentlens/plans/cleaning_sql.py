"""DuckDB SQL equivalents of the `cleaning` queries."""

from rentlens.plans.sightings_sql import (
    FILE_SIGHTINGS,
    parse_date_sql,
    deduplicate_by_id_sql,
    parse_price_sql,
)


def _half_precision_distance_sql(station_index: int) -> str:
    distance_expr = f"nearest_stations[{station_index}].distance"
    ulp_expr = f"pow(2, floor(log2(greatest(abs({distance_expr}), pow(2, -14)))) - 10)"
    return f"round_even({distance_expr} / {ulp_expr}, 0) * {ulp_expr} AS distance_to_station{station_index}"


def clean_listings_sql(source_sql: str) -> str:
    """Return SQL that selects and casts the valid rows of `source_sql`, with their scrape order. Does not deduplicate."""
    return f"""
    SELECT id, {parse_price_sql("price")} AS price, {parse_price_sql("secondary_price")} AS secondary_price,
           coalesce(bathrooms, 1) AS bathrooms, bedrooms, outcode, incode, display_address, property_type, furnish_type,
           title, features, description, council_tax_band, council_tax_exempt, council_tax_included, let_type,
           coalesce(deposit <> 0, false) AS deposit, added_on, {parse_date_sql("listing_update_date")} AS listing_update_date,
           listing_update_reason, {parse_date_sql("first_visible_date")} AS first_visible_date, let_available_date,
           coalesce(size_sq_feet_max, 0) AS size_sq_feet_max, coalesce(size_sq_feet_min, 0) AS size_sq_feet_min,
           coordinates.latitude, coordinates.longitude, nearest_stations[1].name AS station_name1,
           nearest_stations[2].name AS station_name2, nearest_stations[3].name AS station_name3,
           {_half_precision_distance_sql(1)}, {_half_precision_distance_sql(2)}, {_half_precision_distance_sql(3)},
           nearest_stations[1].types AS station_type1, nearest_stations[2].types AS station_type2,
           nearest_stations[3].types AS station_type3, batch_file, batch_pos
    FROM ({source_sql}) AS scraped
    WHERE nearest_stations[1].name IS NOT NULL AND scraped.listing_update_date IS NOT NULL
      AND (bedrooms IS NOT NULL OR (scraped.bathrooms IS NOT NULL AND property_type = 'Studio'))
    """


CLEANED_WITH_SCRAPE_ORDER = clean_listings_sql(deduplicate_by_id_sql("raw_listings"))

CLEAN_LISTINGS = (
    f"SELECT * EXCLUDE (batch_file, batch_pos) FROM ({CLEANED_WITH_SCRAPE_ORDER})"
)

CLEAN_LISTING_FILES = f"SELECT * EXCLUDE (batch_file, batch_pos) FROM ({clean_listings_sql(deduplicate_by_id_sql(FILE_SIGHTINGS))})"

CLEANING_FUNNEL = """
    WITH fates AS (
        SELECT CASE WHEN id IS NULL THEN 1
                    WHEN row_number() OVER (PARTITION BY id ORDER BY batch_file, batch_pos) > 1 THEN 2
                    WHEN nearest_stations[1].name IS NULL THEN 3
                    WHEN bedrooms IS NULL AND bathrooms IS NULL THEN 4
                    WHEN bedrooms IS NULL AND property_type IS DISTINCT FROM 'Studio' THEN 5
                    WHEN added_on IS NULL THEN 6
                    WHEN listing_update_date IS NULL THEN 7
                    ELSE 8 END AS fate
        FROM raw_listings
    )
    SELECT step, rule, (SELECT count(*) FROM fates WHERE fate >= step) AS rows_in,
           (SELECT count(*) FROM fates WHERE fate = step) AS rows_removed,
           (SELECT count(*) FROM fates WHERE fate > step) AS rows_left
    FROM (VALUES (1, 'no_id'), (2, 'repeated_id'), (3, 'no_station'), (4, 'no_rooms'), (5, 'no_bedrooms'),
                 (6, 'no_added_on'), (7, 'no_update_date')) AS rules(step, rule)
"""
