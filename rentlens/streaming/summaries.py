"""Streams that incrementally maintain summary tables by adding each micro-batch's deltas to the previous totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rentlens.functions.parsing import parse_date
from rentlens.operators.spatial import TiledLayer
from rentlens.plans.sightings import (
    NEWLY_LISTED,
    COORDINATE_COLUMNS,
    PRICE_REDUCED,
    rent,
)
from rentlens.schemas import SCRAPE_ORDER_COLUMNS
from rentlens.session import cached
from rentlens.sources.keyed import UpsertTable
from rentlens.streaming.batches import (
    BatchId,
    merge_into_summary,
    start_foreach_batch,
    start_deduplicated_foreach_batch,
)


def _build_changelog(batch_df: DataFrame, state_table: UpsertTable) -> DataFrame:
    """For each ID in the batch, return its previous state, if any, with `sign` -1 and its latest state with `sign` 1."""
    existing_df = (
        state_table.read_keys(batch_df) if state_table.exists() else batch_df.limit(0)
    )
    combined_df = existing_df.withColumn("is_known", lit(True)).unionByName(
        batch_df.withColumn("is_known", lit(False))
    )
    state = struct(*batch_df.columns)
    return (
        combined_df.groupBy("id")
        .agg(
            first(when(col("is_known"), state), ignorenulls=True).alias("before"),
            max_by(state, struct(*SCRAPE_ORDER_COLUMNS)).alias("after"),
        )
        .selectExpr("stack(2, -1, before, 1, after) AS (sign, state)")
        .filter("state IS NOT NULL")
        .select("sign", "state.*")
    )


def start_borough_supply_stream(
    sightings: DataFrame, boroughs: TiledLayer, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `listings`, `reduced` and `mean_rent` per borough at `path`, based on each listing's latest state.

    A newer sighting retracts the previous one's contribution, so `boroughs` must not change across restarts.
    """

    def update_summary(batch_df: DataFrame, batch: BatchId) -> None:
        state_table = UpsertTable(
            batch_df.sparkSession, f"{path}/_states", ["id"], SCRAPE_ORDER_COLUMNS
        )
        with cached(batch_df):
            increments = boroughs.join(
                _build_changelog(batch_df, state_table)
            ).selectExpr(
                "borough_id",
                "borough",
                "sign AS listings",
                "if(is_reduced, sign, 0) AS reduced",
                "if(rent IS NULL, 0, sign) AS priced",
                "cast(sign * zeroifnull(rent) AS decimal(38)) AS rent_total",
            )
            mean_rent = try_divide(col("rent_total").cast("double"), "priced")
            # Commit the summary first: if the job stops between the writes, the replay skips it and only upserts state.
            merge_into_summary(
                increments,
                ["borough_id", "borough"],
                path,
                batch,
                {"mean_rent": mean_rent},
            )
            state_table.upsert(batch_df, batch=batch)

    is_reduced = (
        col("listing_update_reason").eqNullSafe(PRICE_REDUCED).alias("is_reduced")
    )
    projected_df = sightings.filter(col("id").isNotNull()).select(
        "id", *SCRAPE_ORDER_COLUMNS, *COORDINATE_COLUMNS, is_reduced, rent()
    )
    return start_foreach_batch(
        projected_df, update_summary, f"{path}/_progress", interval
    )


def start_daily_updates_stream(
    sightings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct counts of updated, new and reduced listings per `update_date` at `path`."""
    reason = col("listing_update_reason")
    counter_conditions = {
        "listings": lit(True),
        "new_listings": reason == NEWLY_LISTED,
        "reduced_listings": reason == PRICE_REDUCED,
    }
    counters = array(
        *[when(condition, counter) for counter, condition in counter_conditions.items()]
    )
    events = sightings.select(
        parse_date("listing_update_date").alias("update_date"),
        "id",
        explode(counters).alias("counter"),
    ).dropna()

    def update_summary(new_events: DataFrame, batch: BatchId) -> None:
        indicators = [
            (col("counter") == counter).cast("bigint").alias(counter)
            for counter in counter_conditions
        ]
        merge_into_summary(
            new_events.select("update_date", *indicators), ["update_date"], path, batch
        )

    return start_deduplicated_foreach_batch(
        events, update_summary, f"{path}/_progress", interval
    )
