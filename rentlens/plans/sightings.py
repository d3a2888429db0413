"""Shared column expressions and transformations for scraped listing records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rentlens.functions.parsing import parse_price
from rentlens.operators.dedupe import first_per_key
from rentlens.schemas import NESTED_FIELDS, SCRAPE_ORDER_COLUMNS, STATION_SLOTS
from rentlens.sources.tables import read_input_table

# Map each station struct field to its column prefix in the cleaned and landing tables.
CLEANED_STATION_COLUMNS = {
    "name": "station_name",
    "distance": "distance_to_station",
    "types": "station_type",
}
LANDING_STATION_COLUMNS = {
    "name": "name",
    "distance": "distance",
    "types": "station_types",
}

# Two of the `listing_update_reason` values that the source uses.
NEWLY_LISTED = "new"
PRICE_REDUCED = "price_reduced"

COORDINATE_COLUMNS = ("coordinates.latitude", "coordinates.longitude")


def get_station_field(slot: int, field: str) -> Column:
    """Return `field` of the station at the 1-based index `slot`, or null if the listing has fewer stations."""
    return expr(f"get(nearest_stations.{field}, {slot - 1})")


def rent() -> Column:
    """Parse the monthly rent in pounds from the `price` column."""
    return parse_price("price").alias("rent")


def flatten(
    sightings_df: DataFrame, station_prefixes: dict[str, str] = CLEANED_STATION_COLUMNS
) -> DataFrame:
    """Flatten the coordinates struct and station array into top-level columns, always with three station slots."""
    station_columns = [
        get_station_field(slot, field).alias(f"{prefix}{slot}")
        for field, prefix in station_prefixes.items()
        for slot in STATION_SLOTS
    ]
    return sightings_df.select("*", *COORDINATE_COLUMNS, *station_columns).drop(
        *NESTED_FIELDS
    )


def get_first_sightings(sightings_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `id`, `batch_file`, `batch_pos` and `columns` from the earliest scraped record of each listing.

    `columns` are evaluated before the shuffle, so keep them as narrow as possible.
    """
    valid_df = sightings_df.filter(col("id").isNotNull()).select(
        "id", *SCRAPE_ORDER_COLUMNS, *columns
    )
    return first_per_key(valid_df, ["id"], SCRAPE_ORDER_COLUMNS)


def read_deduplicated_listings(
    spark: SparkSession, tables: str, *columns: Column | str
) -> DataFrame:
    """Read `id` and `columns` from `raw_listings`, keeping the earliest record for each id."""
    return get_first_sightings(
        read_input_table(spark, tables, "raw_listings"), *columns
    ).drop(*SCRAPE_ORDER_COLUMNS)
