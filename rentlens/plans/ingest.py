"""Validate scrape files and load them into the landing table, which stores each listing's latest state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_json

from rentlens.functions.parsing import parse_price
from rentlens.plans.sightings import LANDING_STATION_COLUMNS, flatten
from rentlens.schemas import SCRAPE_ORDER_COLUMNS, SIGHTING_SCHEMA, require_columns
from rentlens.session import make_temp_path
from rentlens.sources import scrapes
from rentlens.sources.database import DatabaseTable, embedded_database_url
from rentlens.sources.json_records import read_json_records, write_json_records
from rentlens.sources.keyed import UpsertTable
from rentlens.sources.tables import read_input_table

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.rentlens.databaseUrl"


class LandingTable:
    """Flattened, unparsed listings keyed by `id`. The latest sighting overwrites the whole row, including nulls.

    Each row stores its source file and position, so a late or replayed load never overwrites newer data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["id"], SCRAPE_ORDER_COLUMNS)

    def start_from(self, stored_listings: DataFrame) -> None:
        """Initialize the table with existing rows, which any scrape supersedes. No-op if the table exists."""
        null_order_columns = {
            name: lit(None).cast(SIGHTING_SCHEMA[name].dataType)
            for name in SCRAPE_ORDER_COLUMNS
        }
        self._table.create(stored_listings.withColumns(null_order_columns))

    def load(self, sightings: DataFrame | None) -> int:
        """Atomically upsert the sightings and return the number of rows rejected for a null id."""
        if sightings is None:
            raise ValueError("The load is missing.")
        require_columns(sightings, SIGHTING_SCHEMA.names, "The scraped records")
        total_count, valid_count = sightings.agg(count("*"), count("id")).first()
        if valid_count < total_count:
            log.warning(
                "Rejected %d of %d scraped rows, which have no id",
                total_count - valid_count,
                total_count,
            )
        if valid_count:
            self._table.upsert(to_landing_rows(sightings))
        return total_count - valid_count

    def load_batch(self, sightings: DataFrame, batch: tuple[str, int]) -> None:
        """Upsert one streaming micro-batch. Idempotent: replaying a batch has no effect."""
        self._table.upsert(to_landing_rows(sightings), batch=batch)

    def read(self) -> DataFrame:
        return self._table.read().drop(*SCRAPE_ORDER_COLUMNS)

    def read_ids(self, ids_df: DataFrame) -> DataFrame:
        """Return the rows whose id appears in `ids_df`."""
        return self._table.read_keys(ids_df).drop(*SCRAPE_ORDER_COLUMNS)


def to_landing_rows(sightings: DataFrame) -> DataFrame:
    """Flatten sightings with a non-null id to the landing schema, keeping the scrape order columns."""
    return flatten(
        sightings.filter(col("id").isNotNull()).select(*SIGHTING_SCHEMA.names),
        LANDING_STATION_COLUMNS,
    )


def upsert_into_database(
    sightings: DataFrame, url: str, table_name: str, text_type: str = "TEXT", **options
) -> DatabaseTable:
    """Upsert sightings into a database landing table, creating it if needed. Arrays are serialized as JSON.

    `text_type` is the database's type for unbounded text, and `options` are passed to `DatabaseTable`.
    """
    landing_df = to_landing_rows(sightings)
    landing_df = landing_df.withColumns(
        {
            column: to_json(column)
            for column, dtype in landing_df.dtypes
            if dtype.startswith("array")
        }
    )
    sql_types = {
        "bigint": "BIGINT NOT NULL",
        "double": "DOUBLE PRECISION",
        "boolean": "BOOLEAN",
        "string": text_type,
    }
    column_types = {
        column: sql_types[dtype]
        for column, dtype in landing_df.drop(*SCRAPE_ORDER_COLUMNS).dtypes
    }
    table = DatabaseTable(
        sightings.sparkSession, url, table_name, column_types, **options
    )
    table.create_if_absent()
    table.upsert(landing_df, SCRAPE_ORDER_COLUMNS)
    return table


def get_price_table(
    spark: SparkSession, url: str, table_name: str = "listing_prices"
) -> DatabaseTable:
    """Return the database table of rents keyed by listing id."""
    return DatabaseTable(
        spark, url, table_name, {"id": "BIGINT NOT NULL", "price": "DOUBLE PRECISION"}
    )


def load_scraped_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the scraped listings and upsert them by id into the landing table."""
    landing_table = LandingTable(spark, make_temp_path(spark, "landing"))
    landing_table.start_from(read_input_table(spark, tables_dir, "stored_listings"))
    landing_table.load(read_input_table(spark, tables_dir, "raw_listings"))
    return landing_table.read()


def upsert_prices_into_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the stored and then the scraped rents into a database table, one transaction each.

    Connects to `spark.rentlens.databaseUrl` if set, otherwise to an embedded database local to this process.
    """
    price_table = get_price_table(
        spark,
        spark.conf.get(DATABASE_URL_SETTING, None) or embedded_database_url(spark),
    )
    price_table.create_if_absent()
    for table_name, order_columns in (
        ("stored_listings", ()),
        ("raw_listings", SCRAPE_ORDER_COLUMNS),
    ):
        listings = read_input_table(spark, tables_dir, table_name).filter(
            col("id").isNotNull()
        )
        price_table.upsert(
            listings.withColumn("price", parse_price("price").cast("double")),
            order_columns,
        )
    return price_table.read()


def read_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the JSON scrape files into typed nested records, each with its source file and position."""
    parsed_files = scrapes.parse_files(
        read_input_table(spark, tables_dir, "listing_files")
    )
    return scrapes.sightings(parsed_files).withColumnRenamed("batch_file", "file_name")


def validate_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each input file for a missing payload, malformed JSON, an empty batch and invalid ids."""
    return scrapes.validate(read_input_table(spark, tables_dir, "listing_files"))


def listing_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which fields appear in the scrape files and how often they are non-null, to detect schema drift."""
    return scrapes.field_coverage(read_input_table(spark, tables_dir, "listing_files"))


def json_handover_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored listings as JSON records and read them back as the downstream job would."""
    path = make_temp_path(spark, "handover")
    write_json_records(read_input_table(spark, tables_dir, "stored_listings"), path)
    return read_json_records(spark, path)
