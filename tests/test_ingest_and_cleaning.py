"""Tests for scrape file ingestion, the landing table and cleaning rules, using synthetic rows and files."""

import json

import pytest

from rentlens.operators.lookups import create_local_table
from rentlens.plans import ingest
from rentlens.schemas import SCRAPE_ORDER_COLUMNS
from rentlens.sources.tables import get_current_version, read_table
from tests.support import (
    assert_matches_sql,
    records,
    make_sighting,
    sightings,
    collect_sorted_tuples,
)


def _create_files_df(spark, files):
    return create_local_table(spark, files.items(), "file_name string, body string")


def test_landing_table_upserts_latest_record_including_nulls(spark, tmp_path):
    landing = ingest.LandingTable(spark, str(tmp_path))
    landing.start_from(
        ingest.to_landing_rows(
            sightings(spark, make_sighting(1), make_sighting(2))
        ).drop(*SCRAPE_ORDER_COLUMNS)
    )
    batch_df = sightings(
        spark,
        make_sighting(1, pos=1, price=None, nearest_stations=None),
        make_sighting(1),
        make_sighting(None, pos=2),
    )
    assert [landing.load(batch_df), landing.load(batch_df)] == [1, 1]
    assert collect_sorted_tuples(landing.read(), "id", "price", "name1") == [
        (1, None, None),
        (2, "£1,500 pcm", "Mill Halt"),
    ]

    version = get_current_version(spark, str(tmp_path))
    assert landing.load(sightings(spark)) == 0
    with pytest.raises(ValueError, match="missing"):
        landing.load(None)
    assert get_current_version(spark, str(tmp_path)) == version


def test_json_round_trip_returns_stored_rows_and_their_json(spark, tables, duck):
    result_df = ingest.json_handover_round_trip(spark, tables)
    assert_matches_sql(result_df.drop("record"), duck, "SELECT * FROM stored_listings")
    for row in records(result_df):
        assert json.loads(row.pop("record")) == {
            name: value for name, value in row.items() if value is not None
        }
