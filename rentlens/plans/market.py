"""Reports on listing supply and rents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, desc, explode, try_divide

from rentlens.functions.categories import reduce_station_type
from rentlens.functions.text import word_count
from rentlens.operators import profile, quantiles
from rentlens.operators.ranking import summarize_changes, top_n_per_group
from rentlens.plans.cleaning import clean
from rentlens.plans.enrichment import enriched_listings
from rentlens.plans.geography import tile_boroughs
from rentlens.plans.sightings import (
    COORDINATE_COLUMNS,
    PRICE_REDUCED,
    read_deduplicated_listings,
    rent,
    get_station_field,
)
from rentlens.schemas import (
    DISTANCE_FEATURES,
    NUMERIC_FEATURES,
    SCRAPE_ORDER_COLUMNS,
    STATION_SLOTS,
)
from rentlens.settings import PRICE_LIMIT
from rentlens.sources.tables import read_input_table

_STATIONS_PER_BOROUGH = 5


def borough_rent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the listing count and the median and mean rent per borough from raw scrapes."""
    boroughs = read_input_table(spark, tables_dir, "boroughs")
    listings = clean(read_input_table(spark, tables_dir, "raw_listings")).select(
        "price", "latitude", "longitude"
    )
    rent_stats = quantiles.summarize(
        tile_boroughs(boroughs).join(listings),
        ["borough_id"],
        "price",
        quantiles.MEDIAN,
    )
    return boroughs.join(rent_stats, "borough_id", "left").selectExpr(
        "borough_id",
        "name AS borough",
        "zeroifnull(rows) AS listings",
        "zeroifnull(n) AS priced",
        "median AS median_rent",
        "mean AS mean_rent",
    )


def rent_by_zone_and_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate rents by fare zone, road-noise class and bedroom count."""
    group_columns = ("zone", "noise_class", "bedrooms")
    listings = (
        enriched_listings(spark, tables_dir)
        .select("id", *group_columns, "price", col("tfl1").cast("int"))
        .distinct()
    )
    return quantiles.summarize(
        listings, group_columns, "price", quantiles.MEDIAN, sums=["tfl1"]
    ).selectExpr(
        *group_columns,
        "rows AS listings",
        "median AS median_rent",
        "mean AS mean_rent",
        "tfl1 / rows AS tfl_share"
    )


def rent_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate rent quartiles per postcode district, for when exact quartiles are too expensive."""
    listings = read_deduplicated_listings(spark, tables_dir, "outcode", rent()).filter(
        "outcode IS NOT NULL AND rent IS NOT NULL"
    )
    return quantiles.approximate_quartiles(listings, ["outcode"], "rent")


def group_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of listings with a title by fare zone, borough, property type and furnishing."""
    dimensions = ("zone", "borough", "property_type", "furnish_type")
    shares = profile.group_shares(
        read_input_table(spark, tables_dir, "past_listings"),
        dimensions,
        "title",
        ["furnish_type"],
    )
    return shares.withColumnRenamed("count", "listings")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each numeric modelling column with count, mean, standard deviation, min, max and exact quartiles."""
    columns = ("price", "bedrooms", "bathrooms", *NUMERIC_FEATURES)
    return profile.describe(
        read_input_table(spark, tables_dir, "past_listings"), columns
    )


def distance_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute histograms of the distances to the city centre and to the three nearest stations."""
    bins = profile.histograms(
        read_input_table(spark, tables_dir, "past_listings"), DISTANCE_FEATURES
    )
    return bins.withColumnRenamed("count", "listings")


def price_boxplots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics of rent for the whole city and for each borough."""
    scoped_listings = profile.with_overall_scope(
        read_input_table(spark, tables_dir, "past_listings"), "borough"
    )
    return quantiles.boxplot_stats(scoped_listings, ["scope", "name"], "price").select(
        "scope",
        "name",
        "n",
        *quantiles.QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers_low",
        "outliers_high"
    )


def price_density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a kernel density estimate of rent for each fare zone."""
    listings = read_input_table(spark, tables_dir, "past_listings").filter(
        col("price") < PRICE_LIMIT
    )
    return profile.density_curves(listings, "zone", "price")


def price_reduced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find listings scraped just after a price reduction, while the site still shows 'Reduced today' or similar."""
    columns = (
        "added_on",
        "first_visible_date",
        "let_available_date",
        "listing_update_reason",
        "listing_update_date",
    )
    listings = clean(read_input_table(spark, tables_dir, "raw_listings")).select(
        "id", *columns
    )
    return listings.filter(
        (col("listing_update_reason") == PRICE_REDUCED) & (word_count("added_on") == 2)
    )


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track listings across scrape batches and report those whose rent changed."""
    sightings = read_input_table(spark, tables_dir, "raw_listings").select(
        "id", *SCRAPE_ORDER_COLUMNS, rent()
    )
    price_history = sightings.filter("id IS NOT NULL AND rent IS NOT NULL").distinct()
    return (
        summarize_changes(price_history, "id", SCRAPE_ORDER_COLUMNS, "rent")
        .filter("falls + rises > 0")
        .toDF(
            "id", "sightings", "first_rent", "last_rent", "lowest_rent", "cuts", "rises"
        )
    )


def _load_listings_with_station(
    spark: SparkSession, tables_dir: str, *columns
) -> DataFrame:
    listings = read_deduplicated_listings(
        spark, tables_dir, get_station_field(1, "name").alias("station_name"), *columns
    )
    return listings.filter(col("station_name").isNotNull())


def station_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct stations and the listings per station for each of the three station slots."""
    listings = read_deduplicated_listings(
        spark,
        tables_dir,
        *[get_station_field(slot, "name").alias(str(slot)) for slot in STATION_SLOTS]
    )
    counts = profile.distinct_counts(
        listings.filter(col("1").isNotNull()), [str(slot) for slot in STATION_SLOTS]
    )
    return counts.select(
        col("column_name").cast("int").alias("slot"),
        col("values").alias("stations"),
        try_divide("rows", "values").alias("listings_per_station"),
    )


def station_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank stations by nearby listing count and compute their cumulative share of listings."""
    listings = _load_listings_with_station(
        spark, tables_dir, col("title").isNotNull().alias("titled")
    )
    return profile.cumulative_share(
        listings, "station_name", "titled"
    ).withColumnRenamed("count", "listings")


def busiest_stations_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five stations by listing count in each borough."""
    listings = _load_listings_with_station(
        spark, tables_dir, *COORDINATE_COLUMNS, col("title").isNotNull().alias("titled")
    ).filter("titled")
    counts = (
        tile_boroughs(read_input_table(spark, tables_dir, "boroughs"))
        .join(listings)
        .groupBy("borough_id", "borough", "station_name")
        .agg(count("*").alias("listings"))
    )
    top_stations = top_n_per_group(
        counts,
        ["borough_id"],
        [desc("listings"), "station_name"],
        _STATIONS_PER_BOROUGH,
    )
    return top_stations.select(
        "borough_id", "borough", "place", "station_name", "listings"
    )


def station_types_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count listings by their nearest station's transport types, and map each type to its reduced type."""
    listings = read_deduplicated_listings(
        spark, tables_dir, get_station_field(1, "types").alias("types")
    )
    station_types = listings.select(
        explode(array_distinct("types")).alias("station_type")
    ).filter("station_type IS NOT NULL")
    counts = station_types.groupBy("station_type").agg(count("*").alias("listings"))
    return counts.select(
        "station_type",
        reduce_station_type(col("station_type")).alias("reduced_type"),
        "listings",
    )
