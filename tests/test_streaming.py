"""Tests for streaming jobs with late, duplicate and replayed input, using synthetic rows and files."""

from datetime import date

import pytest

from rentlens.operators.lookups import create_local_table
from rentlens.plans.geography import tile_boroughs
from rentlens.plans.ingest import LandingTable
from rentlens.schemas import POLYGONS_TYPE
from rentlens.sources import tables
from rentlens.streaming import listings, summaries
from rentlens.streaming.batches import (
    merge_into_summary,
    start_deduplicated_foreach_batch,
    read_sightings_stream,
)
from tests.support import make_box_ring, make_sighting, sightings, collect_sorted_tuples


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append input rows and run a streaming job. With `crash`, fail right after the first commit, then restart."""
    input_dir = str(tmp_path / "inbox")
    original_commit = tables.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("lost the application")

    def run_stream(start_query, *rows: dict, crash: bool = False) -> None:
        sightings(spark, *rows).write.mode("append").parquet(input_dir)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="lost the application"
            ):
                patch.setattr(tables, "commit", commit_then_fail)
                start_query(read_sightings_stream(spark, input_dir)).awaitTermination()
        start_query(read_sightings_stream(spark, input_dir)).awaitTermination()

    return run_stream


def test_cleaning_uses_earliest_sighting_even_when_it_arrives_late(
    spark, deliver, output
):
    def start_query(stream_df):
        return listings.start_cleaning_stream(stream_df, output)

    deliver(
        start_query,
        make_sighting(1, "b", 0),
        make_sighting(2, "b", 1),
        make_sighting(3, "b", 2, nearest_stations=None),
    )
    assert collect_sorted_tuples(
        listings.read_cleaned_listings(spark, output), "id"
    ) == [(1,), (2,)]
    deliver(
        start_query,
        make_sighting(1, "a", 0, price="£7"),
        make_sighting(2, "a", 1, bedrooms=None),
        make_sighting(3, "c"),
        crash=True,
    )
    assert collect_sorted_tuples(
        listings.read_cleaned_listings(spark, output), "id", "price"
    ) == [(1, 7)]


def test_newer_sighting_retracts_older_one_from_borough_totals(spark, deliver, output):
    shapes = [
        (1, "West", [[make_box_ring(0, 0, 1, 1)]]),
        (2, "East", [[make_box_ring(1, 0, 2, 1)]]),
    ]
    schema = f"borough_id bigint, name string, polygons {POLYGONS_TYPE.simpleString()}"
    boroughs = tile_boroughs(create_local_table(spark, shapes, schema))

    def start_query(stream_df):
        return summaries.start_borough_supply_stream(stream_df, boroughs, output)

    def make_sighting_at(longitude: float, *args, **fields) -> dict:
        return make_sighting(
            *args, coordinates={"latitude": 0.5, "longitude": longitude}, **fields
        )

    def read_summary():
        return collect_sorted_tuples(
            tables.read_table(spark, output),
            "borough",
            "listings",
            "reduced",
            "mean_rent",
        )

    boundary_sighting = make_sighting_at(
        1.0, 1, "b", 0, price="£100", listing_update_reason="price_reduced"
    )
    deliver(
        start_query,
        boundary_sighting,
        boundary_sighting,
        make_sighting_at(1.5, 2, "b", 1, price="£300"),
    )
    assert read_summary() == [("East", 2, 1, 200), ("West", 1, 1, 100)]
    deliver(
        start_query,
        make_sighting_at(1.5, 1, "c", 0, price="POA"),
        make_sighting_at(0.5, 2, "a", 0),
        boundary_sighting,
        crash=True,
    )
    assert read_summary() == [("East", 2, 0, 300)]
    deliver(
        start_query,
        make_sighting_at(9.0, 2, "d", 0),
        make_sighting_at(1.5, 1, "c", 0, price="POA"),
    )
    assert read_summary() == [("East", 1, 0, None)]


def test_listing_is_counted_once_per_day_and_reason(spark, deliver, output):
    def start_query(stream_df):
        return summaries.start_daily_updates_stream(stream_df, output)

    def make_update(
        day: str | None, listing_id: int | None, reason: str | None
    ) -> dict:
        return make_sighting(
            listing_id, listing_update_date=day, listing_update_reason=reason
        )

    day = "2024-05-01"
    deliver(
        start_query,
        make_update(day, 1, "new"),
        make_update(f"{day}T23:00", 1, "new"),
        make_update(day, None, "new"),
        make_update("?", 3, "new"),
    )
    deliver(
        start_query,
        make_update(day, 1, "price_reduced"),
        make_update(day, 2, None),
        make_update("1999-01-01", 1, "New"),
        crash=True,
    )
    deliver(
        start_query,
        make_update(day, 1, "new"),
        make_update(day, 2, None),
        make_update(None, 4, "new"),
    )
    assert collect_sorted_tuples(tables.read_table(spark, output)) == [
        (date(1999, 1, 1), 1, 0, 0),
        (date(2024, 5, 1), 2, 1, 1),
    ]


def test_summary_merge_rejects_different_stream_id(spark, output):
    increments_df = create_local_table(
        spark, [("a", 1)], "name string, listings bigint"
    )
    merge_into_summary(increments_df, ["name"], output, ("first", 0))
    with pytest.raises(RuntimeError, match="count twice"):
        merge_into_summary(increments_df, ["name"], output, ("second", 0))


def test_deduplicates_within_and_across_batches(spark, deliver, output):
    def start_query(stream_df):
        def append_batch(batch_df, _):
            batch_df.write.mode("append").parquet(output)

        return start_deduplicated_foreach_batch(
            stream_df.select("id", "price"), append_batch, f"{output}_progress", None
        )

    deliver(
        start_query,
        *[make_sighting(1)] * 500,
        make_sighting(2, price=None),
        make_sighting(2, price=None),
    )
    deliver(start_query, make_sighting(1), make_sighting(3, price="£3"))
    assert collect_sorted_tuples(spark.read.parquet(output)) == [
        (1, "£1,500 pcm"),
        (2, None),
        (3, "£3"),
    ]
