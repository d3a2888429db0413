"""Data quality reports on the scraped records, used to choose the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    expr,
    split,
    struct,
    when,
    zeroifnull,
)

from rentlens.functions.parsing import is_nonzero
from rentlens.operators import profile
from rentlens.operators.ranking import with_row_index
from rentlens.plans.sightings import (
    read_deduplicated_listings,
    get_first_sightings,
    flatten,
    rent,
    get_station_field,
)
from rentlens.schemas import SCRAPE_ORDER_COLUMNS
from rentlens.sources.tables import read_input_table

_VALUE_COUNT_COLUMNS = (
    "published",
    "archived",
    "sold",
    "display_status",
    "let_type",
    "listing_update_reason",
)


def index_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the scraped listings, count the records per id, and add a consecutive row index in scrape order."""
    listings_df = (
        read_input_table(spark, tables, "raw_listings")
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(struct(*SCRAPE_ORDER_COLUMNS)).alias("first"),
            count("*").alias("copies"),
        )
    )
    return with_row_index(
        listings_df.select("id", "first.*", "copies"), SCRAPE_ORDER_COLUMNS
    )


def lookup_undated_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the other date-related fields of listings that cleaning will drop for a missing update date."""
    columns = (
        "added_on",
        "first_visible_date",
        "let_available_date",
        "listing_update_reason",
    )
    listings_df = read_deduplicated_listings(
        spark, tables, col("listing_update_date").isNull().alias("undated"), *columns
    )
    return listings_df.filter(col("undated") & col("added_on").isNotNull()).drop(
        "undated"
    )


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the nulls in each scraped column, and flag columns that are over 95% null."""
    flattened_df = flatten(read_input_table(spark, tables, "raw_listings"))
    columns = [
        name
        for name in flattened_df.columns
        if name not in ("id", *SCRAPE_ORDER_COLUMNS)
    ]
    # Deduplicate on one null flag per column to avoid shuffling the text values.
    null_flags = expr(
        f"array({', '.join(f'`{name}` IS NULL' for name in columns)})"
    ).alias("gaps")
    null_conditions = {
        name: expr(f"gaps[{index}]") for index, name in enumerate(columns)
    }
    return profile.missing_value_profile(
        get_first_sightings(flattened_df, null_flags), null_conditions
    )


def listing_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count status and category values, to find near-constant columns and property types with no bedroom count."""
    listings_df = read_deduplicated_listings(
        spark,
        tables,
        *_VALUE_COUNT_COLUMNS,
        array_join("tags", ",").alias("tags"),
        col("bedrooms").try_cast("bigint").alias("bedrooms"),
        col("bathrooms").try_cast("bigint").alias("bathrooms"),
        when(col("bedrooms").isNull(), col("property_type")).alias(
            "type_without_bedrooms"
        ),
    ).drop("id")
    return profile.value_counts(listings_df, listings_df.columns).withColumnRenamed(
        "count", "listings"
    )


def outlier_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and share of listings matching each outlier or missing-value condition, before cleaning."""
    conditions = {
        "bedrooms_over_8": col("bedrooms") > 8,
        "bathrooms_over_6": col("bathrooms") > 6,
        "station_over_1": get_station_field(1, "distance") > 1,
        "station_over_2": get_station_field(1, "distance") > 2,
        "rent_over_10000": rent() > 10_000,
        "has_deposit": is_nonzero("deposit"),
        "no_rooms": col("bedrooms").isNull() & col("bathrooms").isNull(),
        "no_bathrooms": col("bathrooms").isNull(),
        "no_tax_band": col("council_tax_band").isNull(),
    }
    flags_df = read_deduplicated_listings(
        spark,
        tables,
        *[condition.alias(name) for name, condition in conditions.items()],
    )
    shares_df = profile.condition_shares(
        flags_df, {name: col(name) for name in conditions}
    )
    return shares_df.withColumnsRenamed({"condition": "measure", "count": "listings"})


def batch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Report the row counts, number of new listings and maximum rent for each scrape batch."""
    raw_df = read_input_table(spark, tables, "raw_listings")
    batch_stats_df = raw_df.groupBy("batch_file").agg(
        count("*").alias("loaded_rows"),
        count_distinct("batch_pos").alias("records"),
        count_distinct("id").alias("distinct_ids"),
        F.max(rent()).alias("max_rent"),
    )
    first_seen_df = (
        raw_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("batch_file").alias("batch_file"))
    )
    return batch_stats_df.join(
        first_seen_df.groupBy("batch_file").count(), "batch_file", "left"
    ).select(
        "batch_file",
        "loaded_rows",
        "records",
        "distinct_ids",
        zeroifnull("count").alias("new_ids"),
        "max_rent",
    )


def address_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Split display addresses on commas, without trimming, to inspect their inconsistent formats."""
    parts = split("display_address", ",")
    listings_df = read_deduplicated_listings(spark, tables, "display_address")
    return listings_df.select(
        "id", parts.alias("pieces"), array_size(parts).alias("piece_count")
    )


def distinct_listings_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate distinct counts of scraped listings and stations, per postcode district and overall."""
    sightings_df = read_input_table(spark, tables, "raw_listings").filter(
        col("id").isNotNull()
    )
    projected_df = sightings_df.select(
        "outcode",
        col("id").alias("listings"),
        get_station_field(1, "name").alias("stations"),
    )
    scoped_df = profile.with_overall_scope(projected_df, "outcode")
    counts_df = profile.approximate_distinct_counts(
        scoped_df, ["scope", "name"], ["listings", "stations"]
    )
    return counts_df.withColumnRenamed("rows", "sightings")
