"""Incremental refresh of the feature table from the landing table. Cost scales with batch size, not table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, struct

from rentlens.plans.cleaning import clean_landing_rows
from rentlens.plans.enrichment import DEFAULT_RULES, CityMap, enrich
from rentlens.plans.ingest import LandingTable
from rentlens.session import cached, make_temp_path
from rentlens.settings import EnrichmentRules
from rentlens.sources.keyed import UpsertTable
from rentlens.sources.tables import read_input_table


class FeatureTable:
    """Feature rows derived from the latest state of each listing in a landing table.

    A listing's rows are stored in one array, so a single commit inserts, replaces or deletes all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing: LandingTable,
        city_map: CityMap,
        rules: EnrichmentRules = DEFAULT_RULES,
    ):
        self._table = UpsertTable(spark, path, ["id"])
        self._landing = landing
        self._city = city_map
        self._rules = rules

    def build(self) -> None:
        """Create the table with features for all listings. No-op if the table already exists."""
        self._table.create(self._by_listing(self._landing.read()))

    def refresh(self, batch_df: DataFrame) -> None:
        """Recompute and upsert features for the ids in a batch already loaded into the landing table. Idempotent."""
        with cached(self._landing.read_ids(batch_df)) as listings_df:
            self._table.upsert(
                listings_df.select("id").join(
                    self._by_listing(listings_df), "id", "left"
                )
            )

    def read(self) -> DataFrame:
        return self._table.read().select(inline("rows"))

    def _by_listing(self, listings_df: DataFrame) -> DataFrame:
        features_df = enrich(clean_landing_rows(listings_df), self._city, self._rules)
        return features_df.groupBy("id").agg(
            collect_list(struct(*features_df.columns)).alias("rows")
        )


def refresh_features_from_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Build features from the stored listings, load the scraped listings, and refresh only the affected features."""
    base_path = make_temp_path(spark, "refreshed")
    batch_df = read_input_table(spark, tables, "raw_listings")
    landing = LandingTable(spark, f"{base_path}/landing")
    feature_table = FeatureTable(
        spark, f"{base_path}/features", landing, CityMap.from_tables(spark, tables)
    )
    landing.start_from(read_input_table(spark, tables, "stored_listings"))
    feature_table.build()
    landing.load(batch_df)
    feature_table.refresh(batch_df)
    return feature_table.read()
