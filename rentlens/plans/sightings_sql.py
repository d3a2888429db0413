"""DuckDB SQL fragments shared by the other `*_sql` modules."""

# Columns that flattening leaves unchanged.
SCALAR_COLUMNS = """
    id, price, secondary_price, bathrooms, bedrooms, outcode, incode, display_address, property_type, furnish_type,
    title, features, description, council_tax_band, council_tax_exempt, council_tax_included, let_type, type, deposit,
    added_on, listing_update_date, listing_update_reason, first_visible_date, let_available_date, size_sq_feet_max,
    size_sq_feet_min
"""


def parse_price_sql(column: str) -> str:
    """Build a SQL expression that parses the leading amount of a price string."""
    return f"try_cast(regexp_replace(split_part({column}, ' ', 1), '[^0-9]', '', 'g') AS BIGINT)"


def parse_date_sql(column: str) -> str:
    """Build a SQL expression that parses the leading ISO date of a string."""
    return f"try_cast(regexp_extract({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"


def deduplicate_by_id_sql(relation: str, direction: str = "ASC") -> str:
    """Build a query that keeps the earliest record for each id, or the latest if `direction` is DESC."""
    return f"""
    SELECT * FROM {relation} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_file {direction}, batch_pos {direction}) = 1
    """


FIRST_SIGHTINGS = f"""(
    SELECT *, coordinates.latitude, coordinates.longitude, {parse_price_sql("price")} AS rent,
           nearest_stations[1].name AS station_name
    FROM ({deduplicate_by_id_sql("raw_listings")})
)"""

# One JSON record per array element in the scrape files. Only valid, top-level `.json` files are included.
FILE_RECORDS = """(
    SELECT file_name, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INTEGER AS batch_pos
    FROM (
        SELECT file_name, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
        FROM listing_files WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
    )
)"""

_RECORD_JSON_SCHEMA = """{
    "id": "BIGINT", "price": "VARCHAR", "secondaryPrice": "VARCHAR", "bathrooms": "DOUBLE", "bedrooms": "DOUBLE",
    "outcode": "VARCHAR", "incode": "VARCHAR", "displayAddress": "VARCHAR", "propertyType": "VARCHAR",
    "furnishType": "VARCHAR", "title": "VARCHAR", "features": ["VARCHAR"], "description": "VARCHAR",
    "councilTaxBand": "VARCHAR", "councilTaxExempt": "BOOLEAN", "councilTaxIncluded": "BOOLEAN", "letType": "VARCHAR",
    "type": "VARCHAR", "deposit": "DOUBLE", "addedOn": "VARCHAR", "listingUpdateDate": "VARCHAR",
    "listingUpdateReason": "VARCHAR", "firstVisibleDate": "VARCHAR", "letAvailableDate": "VARCHAR",
    "sizeSqFeetMax": "DOUBLE", "sizeSqFeetMin": "DOUBLE", "coordinates": {"latitude": "DOUBLE", "longitude": "DOUBLE"},
    "nearestStations": [{"name": "VARCHAR", "distance": "DOUBLE", "types": ["VARCHAR"]}]
}"""

FILE_SIGHTINGS = f"""(
    SELECT * FROM (SELECT file_name, batch_pos, unnest(json_transform(record, '{_RECORD_JSON_SCHEMA}')) FROM {FILE_RECORDS})
        AS typed(batch_file, batch_pos, {SCALAR_COLUMNS}, coordinates, nearest_stations)
)"""
