"""DuckDB SQL equivalent of the `refresh` query, as a full rebuild from the merged landing table."""

from rentlens.plans.cleaning_sql import clean_listings_sql
from rentlens.plans.enrichment_sql import enrich_listings_sql
from rentlens.plans.ingest_sql import LOAD_SCRAPED_LISTINGS

_STATION_STRUCTS_SQL = ", ".join(
    f"{{'name': name{n}, 'distance': distance{n}, 'types': station_types{n}}}"
    for n in (1, 2, 3)
)
_LANDING_AS_SIGHTINGS_SQL = f"""
    SELECT *, {{'latitude': latitude, 'longitude': longitude}} AS coordinates, [{_STATION_STRUCTS_SQL}] AS nearest_stations,
           '' AS batch_file, 0 AS batch_pos
    FROM ({LOAD_SCRAPED_LISTINGS})
"""
_CLEANED_LISTINGS_SQL = f"SELECT * EXCLUDE (batch_file, batch_pos) FROM ({clean_listings_sql(_LANDING_AS_SIGHTINGS_SQL)})"

REFRESH_FEATURES_FROM_LANDING = (
    f"SELECT * FROM ({enrich_listings_sql(_CLEANED_LISTINGS_SQL)}) WHERE price < 10000"
)
