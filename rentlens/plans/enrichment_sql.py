"""DuckDB SQL equivalent of the `enrichment` query."""

from rentlens.plans.cleaning_sql import CLEAN_LISTINGS
from rentlens.plans.geography_sql import (
    BUILD_HEX_CELLS,
    borough_lookup_sql,
    cell_lookup_sql,
    distance_and_bearing_sql,
    zone_lookup_sql,
)

CITY_TRANSIT = (
    "('LONDON_UNDERGROUND', 'LIGHT_RAILWAY', 'CABLE_CAR', 'LONDON_OVERGROUND')"
)


def _simplify_station_types_sql(station_index: int) -> str:
    mapped_types_expr = f"[CASE WHEN kind IN {CITY_TRANSIT} THEN 'TFL' ELSE kind END FOR kind IN station_type{station_index}]"
    return (
        f"list_sort(list_distinct({mapped_types_expr})) AS station_type{station_index}"
    )


def _station_type_flags_sql(prefix: str, station_type: str) -> str:
    return ", ".join(
        f"list_contains(station_type{station_index}, '{station_type}') IS TRUE AS {prefix}{station_index}"
        for station_index in (1, 2, 3)
    )


def enrich_listings_sql(cleaned_sql: str) -> str:
    """Return SQL that selects the rows of `cleaned_sql` near a station and adds their features. Does not filter on price."""
    return f"""
    WITH tidy AS MATERIALIZED (
        SELECT * REPLACE (
            trunc(bathrooms)::INTEGER AS bathrooms, trunc(coalesce(bedrooms, 1))::INTEGER AS bedrooms,
            CASE WHEN property_type IN ('Flat', 'Apartment', 'Terraced', 'House', 'Semi-Detached', 'Maisonette',
                                        'House Share', 'Detached', 'End of Terrace', 'Penthouse', 'Flat Share')
                 THEN property_type ELSE 'other' END AS property_type,
            coalesce(let_type, 'not_specified') AS let_type, coalesce(furnish_type, 'uknown') AS furnish_type,
            {_simplify_station_types_sql(1)}, {_simplify_station_types_sql(2)}, {_simplify_station_types_sql(3)}
        ), {{'x': longitude, 'y': latitude}} AS geometry
        FROM ({cleaned_sql}) WHERE distance_to_station1 <= 2
    )
    SELECT *, {_station_type_flags_sql("tfl", "TFL")}, {_station_type_flags_sql("rail", "NATIONAL_TRAIN")}
    FROM tidy
    JOIN {borough_lookup_sql("tidy")} USING (latitude, longitude)
    JOIN {zone_lookup_sql("tidy")} USING (latitude, longitude)
    JOIN {distance_and_bearing_sql("tidy")} USING (latitude, longitude)
    JOIN {cell_lookup_sql("tidy")} USING (latitude, longitude)
    JOIN ({BUILD_HEX_CELLS}) USING (q, r)
    """


ENRICH_LISTINGS = (
    f"SELECT * FROM ({enrich_listings_sql(CLEAN_LISTINGS)}) WHERE price < 10000"
)
