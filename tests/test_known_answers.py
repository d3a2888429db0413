"""Report tests on a small synthetic dataset, with hand-computed results for nulls, ties and boundary values.

The `town` fixture has two adjacent square boroughs. Zone 1 covers the western borough, zone 2 covers the eastern
borough except for its eastern edge, and a road noise contour crosses the western borough.
"""

import math

import pytest
from pyspark.sql.functions import col, lit

from rentlens.functions.geometry import swap_axes
from rentlens.operators.lookups import create_local_table
from rentlens.plans import (
    datasets,
    descriptions,
    geography,
    market,
    neighbours,
    quality,
)
from rentlens.plans.ingest import LandingTable
from rentlens.schemas import POLYGONS_TYPE
from tests.support import (
    make_box_ring,
    layer,
    ring,
    make_sighting,
    sightings,
    collect_sorted_tuples,
)

POLYGONS_DDL = f"polygons {POLYGONS_TYPE.simpleString()}"
WEST = -0.115
BORDER = -0.1
EAST = -0.09
FAR_EAST = -0.082


def make_listing(
    id: int | None, longitude: float | None, file: str = "a", **fields
) -> dict:
    return make_sighting(
        id,
        file,
        id or 0,
        coordinates={"latitude": 51.5, "longitude": longitude},
        **fields,
    )


def near(station_name: str, distance_miles: float, *station_types: str | None) -> dict:
    return {
        "nearest_stations": [
            {
                "name": station_name,
                "distance": distance_miles,
                "types": list(station_types),
            }
        ]
    }


PRICE_REDUCED_FIELDS = {"title": "t", "listing_update_reason": "price_reduced"}
SIGHTINGS = [
    make_listing(
        1,
        WEST,
        price="£1,000",
        bathrooms=1.5,
        added_on="Reduced  today",
        display_address="1 A St, B,",
        **PRICE_REDUCED_FIELDS,
    ),
    make_listing(
        2,
        WEST,
        price="£9,999",
        added_on="Reduced on 1/2",
        **near("Arch", 2.0, "CABLE_CAR", "CABLE_CAR"),
        **PRICE_REDUCED_FIELDS,
    ),
    make_listing(
        3,
        WEST,
        price="£10,000",
        title="t",
        description="CALL or contact us! Recall it.",
        **near("Arch", 1.0, None),
    ),
    make_listing(
        4,
        EAST,
        price="£10,001",
        bedrooms=8.0,
        deposit=0.0,
        display_address="",
        **near("Zoo", 2.01, "TRAM"),
    ),
    make_listing(
        5, BORDER, price="£500", bedrooms=9.0, deposit=5.0, added_on="Added today"
    ),
    make_listing(
        6,
        FAR_EAST,
        price="POA",
        listing_update_date=None,
        added_on="1/2/2024",
        bathrooms=None,
    ),
    *[
        make_listing(
            7, None, "b", price=None, listing_update_date=None, nearest_stations=None
        )
    ]
    * 2,
    make_listing(1, EAST, "b", price="£20"),
    make_listing(None, EAST, "b", price="£30"),
]
STATUS_EXPRS = (
    "true published",
    "false archived",
    "false sold",
    "'' display_status",
    "array('new') tags",
)
HISTORICAL_SCHEMA = (
    "row_id long, price long, title string, zone string, furnish_type string"
)
HISTORICAL_ROWS = [
    (1, 8000, "t", "1", "Furnished"),
    (2, 8001, None, "1", "Furnished"),
    (3, 0, "t", "2", None),
    (4, 5, None, "3", None),
]
VECTORS = [(1, [1, 0]), (2, [1, 0]), (3, [4, 3]), (4, [-2, 0]), (5, [0, 0]), (6, None)]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    west, east, inner_east = (
        [[make_box_ring(min_lon, 51.49, max_lon, 51.51)]]
        for min_lon, max_lon in ((-0.12, BORDER), (BORDER, -0.08), (BORDER, -0.085))
    )
    boroughs = [(1, "West", west), (2, "East", east)]
    zones = [(1, "Zone 1", west), (2, "Zone 2/3", inner_east)]
    road = [[make_box_ring(530_500, 178_000, 531_200, 182_000)]]
    constant_columns = {
        "borough": "West",
        "property_type": "Flat",
        "latitude": 51.5,
        "longitude": WEST,
        "angle_from_center": 0.0,
    }
    table_dfs = {
        "raw_listings": sightings(spark, *SIGHTINGS).selectExpr("*", *STATUS_EXPRS),
        "boroughs": create_local_table(
            spark, boroughs, f"borough_id long, name string, {POLYGONS_DDL}"
        ),
        "fare_zones": create_local_table(
            spark, zones, f"zone_id long, name string, {POLYGONS_DDL}"
        ),
        "noise_contours": create_local_table(
            spark,
            [(1, "55.0-59.9", road), (2, ">=75.0", road), (3, None, road)],
            f"contour_id long, noise_class string, {POLYGONS_DDL}",
        ),
        "past_listings": create_local_table(
            spark, HISTORICAL_ROWS, HISTORICAL_SCHEMA
        ).withColumns({name: lit(x) for name, x in constant_columns.items()}),
        "description_vectors": create_local_table(
            spark, VECTORS, "row_id long, embedding array<float>"
        ),
    }
    folder = tmp_path_factory.mktemp("town")
    for name, df in table_dfs.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_rent_comparison_counts_each_listing_once_per_zone(spark, town):
    assert collect_sorted_tuples(market.rent_by_zone_and_noise(spark, town)) == [
        ("1", "0", 9, 1, 500, 500, 0),
        ("1", ">=75.0", 2, 2, 5499.5, 5499.5, 0.5),
        ("2/3", "0", 9, 1, 500, 500, 0),
    ]


def test_coverage_audit_counts_unmatched_and_duplicated_listings(spark, town):
    expected = [
        (False, 0, 0, False, 1),
        (True, 1, 0, True, 1),
        (True, 1, 1, True, 4),
        (True, 2, 2, True, 1),
    ]
    assert (
        collect_sorted_tuples(geography.location_coverage_audit(spark, town))
        == expected
    )


def test_cell_levels_use_max_noise_class_and_min_zone(spark, town):
    points = [(x, 51.5) for x in (WEST, BORDER, EAST, FAR_EAST)]
    points_df = create_local_table(spark, points, "longitude double, latitude double")
    levels_df = geography.GRID.locate(points_df).join(
        geography.cell_map_levels(spark, town), ["q", "r"]
    )
    assert collect_sorted_tuples(levels_df, "layer", "longitude", "level") == [
        *[
            ("noise", x, level)
            for x, level in ((WEST, 80), (BORDER, 20), (EAST, 20), (FAR_EAST, 20))
        ],
        *[("zone", x, level) for x, level in ((WEST, 1), (BORDER, 1), (EAST, 2.5))],
    ]


def test_price_reduction_requires_update_reason_and_two_word_added_on(spark, town):
    assert collect_sorted_tuples(market.price_reduced_listings(spark, town), "id") == [
        (1,)
    ]


def test_undated_listings_are_returned_only_with_another_date(spark, town):
    assert collect_sorted_tuples(
        quality.lookup_undated_listings(spark, town), "id", "added_on"
    ) == [(6, "1/2/2024")]


def test_outlier_thresholds_are_exclusive_and_ignore_nulls(spark, town):
    expected = {
        "bathrooms_over_6": 0,
        "bedrooms_over_8": 1,
        "has_deposit": 1,
        "no_bathrooms": 1,
        "no_rooms": 0,
    }
    expected |= {
        "no_tax_band": 7,
        "rent_over_10000": 1,
        "station_over_1": 2,
        "station_over_2": 1,
    }
    assert (
        dict(
            collect_sorted_tuples(
                quality.outlier_shares(spark, town), "measure", "listings"
            )
        )
        == expected
    )


def test_value_counts_exclude_nulls(spark, town):
    counts_df = quality.listing_value_counts(spark, town).filter(
        "column_name IN ('bathrooms', 'bedrooms')"
    )
    expected = [
        ("bathrooms", "1", 6, 1),
        *[("bedrooms", value, n, n / 7) for value, n in (("2", 5), ("8", 1), ("9", 1))],
    ]
    assert collect_sorted_tuples(counts_df) == expected


def test_batch_summary_counts_duplicates_and_new_ids(spark, town):
    assert collect_sorted_tuples(quality.batch_summary(spark, town)) == [
        ("a", 6, 6, 6, 6, 10_001),
        ("b", 4, 3, 2, 1, 30),
    ]


def test_addresses_are_split_without_trimming(spark, town):
    parts = collect_sorted_tuples(
        quality.address_parts(spark, town).filter("id IN (1, 2, 4)")
    )
    assert parts == [(1, ["1 A St", " B", ""], 3), (2, None, None), (4, [""], 1)]


def test_null_station_counts_as_one_distinct_value(spark, town):
    assert collect_sorted_tuples(market.station_distinct_counts(spark, town)) == [
        (1, 3, 2),
        (2, 1, 6),
        (3, 1, 6),
    ]


def test_cumulative_share_divides_titled_listings_by_total(spark, town):
    expected = [("Arch", 2, 1, 2 / 6), ("Mill Halt", 1, 2, 3 / 6), ("Zoo", 0, 3, 3 / 6)]
    assert (
        collect_sorted_tuples(market.station_cumulative_share(spark, town)) == expected
    )


def test_station_types_count_once_per_listing(spark, town):
    expected = [
        ("CABLE_CAR", "TFL", 1),
        ("NATIONAL_TRAIN", "NATIONAL_TRAIN", 3),
        ("TRAM", "TRAM", 1),
    ]
    assert collect_sorted_tuples(market.station_types_seen(spark, town)) == expected


def test_share_denominator_is_non_null_rows_for_furnishing_and_all_rows_for_zone(
    spark, town
):
    shares_df = market.group_shares(spark, town).filter(
        "dimension IN ('zone', 'furnish_type')"
    )
    expected_zone_shares = [
        ("zone", "1", 1, 0.25),
        ("zone", "2", 1, 0.25),
        ("zone", "3", 0, 0),
    ]
    assert collect_sorted_tuples(shares_df) == [
        ("furnish_type", "Furnished", 1, 0.5),
        *expected_zone_shares,
    ]


def test_luxury_price_threshold_is_exclusive(spark, town):
    assert collect_sorted_tuples(
        datasets.position_features(spark, town), "row_id", "is_luxury"
    ) == [(1, 0), (2, 1), (3, 0), (4, 0)]


def test_phrase_counts_use_case_insensitive_substring_match(spark, town):
    counts_df = descriptions.boilerplate_phrase_counts(spark, town)
    assert counts_df.count() == 16
    matched_df = counts_df.filter("sentences > 0")
    assert collect_sorted_tuples(matched_df, "phrase", "sentences", "listings") == [
        ("call", 2, 1),
        ("contact", 1, 1),
    ]


def test_identical_vectors_form_one_group(spark, town):
    assert collect_sorted_tuples(
        neighbours.similar_description_groups(spark, town)
    ) == [(1, 1, 2, 2, 1), (1, 3, 2, 1, 0.8)]


def test_cosine_distance_ranges_up_to_two_and_ties_break_by_lowest_id(spark, town):
    farthest = collect_sorted_tuples(
        neighbours.farthest_descriptions(spark, town).filter("row_id IN (2, 4)")
    )
    assert farthest == [
        (2, 1, 4, 2),
        (2, 2, 3, 0.2),
        (2, 3, 1, 0),
        (4, 1, 1, 2),
        (4, 2, 2, 2),
        (4, 3, 3, 1.8),
    ]


def test_boxplots_include_every_threshold_without_valid_vectors(spark, tmp_path):
    invalid_vectors_df = create_local_table(
        spark, VECTORS[-2:], "row_id long, embedding array<float>"
    )
    invalid_vectors_df.write.parquet(f"{tmp_path}/description_vectors.parquet")
    boxplots_df = neighbours.neighbour_count_boxplots(spark, str(tmp_path))
    assert collect_sorted_tuples(
        boxplots_df, "threshold_percent", "median", "outliers"
    ) == [(threshold, None, 0) for threshold in (60, 65, 70, 75)]


def test_heatmap_samples_every_tenth_row_and_includes_diagonal(spark):
    vectors_df = create_local_table(
        spark,
        [(3 * i, [10 - i, i]) for i in range(11)],
        "row_id long, embedding array<float>",
    )
    assert collect_sorted_tuples(neighbours.build_similarity_heatmap(vectors_df)) == [
        (0, 0, 0, 0, 1),
        (0, 10, 0, 30, 0),
        (10, 10, 30, 30, 1),
    ]


def test_swap_axes_preserves_holes_and_nulls(spark):
    shapes_df = layer(
        spark,
        {
            "frame": [[make_box_ring(0, 1, 8, 9), ring((2, 3), (4, 3), (2, 5))]],
            "none": None,
        },
    )
    swapped_rings = [ring((1, 0), (1, 8), (9, 8), (9, 0)), ring((3, 2), (3, 4), (5, 2))]
    expected_df = layer(spark, {"frame": [swapped_rings], "none": None})
    assert collect_sorted_tuples(
        shapes_df.withColumn("polygons", swap_axes(col("polygons")))
    ) == collect_sorted_tuples(expected_df)
