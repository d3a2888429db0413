"""Tests for point-in-polygon joins and hexagon overlays against brute force, and geodesy against published values."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rentlens.operators import geodesy, shapes
from rentlens.operators.lookups import BROADCAST_LIMIT_SETTING, create_local_table
from rentlens.operators.spatial import tile_layer
from rentlens.plans import geography
from rentlens.plans.geography_sql import (
    REPROJECT_NOISE_CONTOURS,
    distance_and_bearing_sql,
)
from tests import plane
from tests.support import (
    assert_matches_sql,
    make_box_ring,
    configured,
    layer,
    get_physical_plan,
    ring,
    collect_sorted_tuples,
)

_RNG = random.Random(7)
# Integer coordinates put many test points exactly on edges, vertices and tile boundaries.
SHAPES = {
    "with hole": [
        [
            plane.generate_star_ring(_RNG, 0, 0, 9, 14, round),
            plane.generate_star_ring(_RNG, 0, 0, 3, 6, round),
        ]
    ],
    "with exclave": [
        [plane.generate_star_ring(_RNG, 6, -5, 3, 8, round)],
        [ring((-14, 14), (-9, 13), (-13, 9))],
    ],
    "island in its hole": [
        [make_box_ring(-12, -12, -2, -2), make_box_ring(-10, -10, -4, -4)],
        [make_box_ring(-8, -8, -6, -6)],
    ],
    "part inside a part": [[make_box_ring(2, 2, 12, 12)], [make_box_ring(4, 4, 9, 9)]],
    "west": [[ring((0, -14), (4, -6), (-6, -9))]],
    "east": [[ring((0, -14), (4, -6), (11, -13))]],
    "comb": [
        [
            ring(
                (-13, 0),
                (-1, 0),
                (-1, 7),
                (-4, 7),
                (-4, 2),
                (-7, 2),
                (-7, 7),
                (-10, 2),
                (-13, 7),
            )
        ]
    ],
    "null": None,
}
TEST_POINTS = [(x / 2, y / 2) for x, y in product(range(-30, 31), repeat=2)]
EDGE_CASE_POINTS = [(None, 1.0), (1.0, None), (-999.0, -999.0), (1e300, -1e300)]


@pytest.fixture(scope="module")
def true_matches():
    return sorted(
        (*p, name)
        for name, shape in SHAPES.items()
        if shape
        for p in TEST_POINTS
        if plane.contains_point(shape, p)
    )


def _points(spark, coords):
    return create_local_table(spark, coords, "longitude double, latitude double")


@pytest.mark.parametrize("tile_size", [None, 0.3, 1.0, 4.0, 100.0])
def test_join_matches_brute_force_at_any_tile_size(spark, true_matches, tile_size):
    tiled = tile_layer(layer(spark, SHAPES), tile_size)
    assert (
        collect_sorted_tuples(
            tiled.join(_points(spark, TEST_POINTS + EDGE_CASE_POINTS))
        )
        == true_matches
    )


def test_layer_above_broadcast_limit_uses_sort_merge_join(spark, true_matches):
    with configured(spark, {BROADCAST_LIMIT_SETTING: 100}):
        joined_df = tile_layer(layer(spark, SHAPES)).join(_points(spark, TEST_POINTS))
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == true_matches


def test_left_join_keeps_each_unmatched_point_once(spark):
    tiled = tile_layer(
        layer(
            spark, {"frame": [[make_box_ring(0, 0, 9, 9), make_box_ring(3, 3, 6, 6)]]}
        )
    )
    joined_df = tiled.join(
        _points(spark, [(3.0, 4.0), (4.0, 4.0), *EDGE_CASE_POINTS]), "left"
    )
    assert Counter(row.name for row in joined_df.collect()) == {"frame": 1, None: 5}


def test_empty_layer_matches_no_points(spark):
    assert (
        tile_layer(layer(spark, {"null": None}))
        .join(_points(spark, [(0.0, 0.0)]))
        .count()
        == 0
    )


def test_count_points_matches_join_counts(spark, true_matches):
    counts_df = tile_layer(layer(spark, SHAPES), 1.5).count_points(
        _points(spark, TEST_POINTS * 2 + EDGE_CASE_POINTS)
    )
    assert dict(collect_sorted_tuples(counts_df)) == Counter(
        name for *_, name in true_matches * 2
    )


def test_one_large_shape_among_many_small_ones_adds_few_candidates(spark):
    small_shapes = {
        f"{x} {y}": [[make_box_ring(x, y, x + 0.8, y + 0.8)]]
        for x, y in product(range(50), repeat=2)
    }
    tiled = tile_layer(
        layer(
            spark,
            {**small_shapes, "world": [[make_box_ring(-9000, -9000, 9000, 9000)]]},
        )
    )
    rng = random.Random(1)
    coords = [(rng.uniform(0, 50), rng.uniform(0, 50)) for _ in range(5000)]
    expected = Counter(
        f"{int(x)} {int(y)}" for x, y in coords if x % 1 <= 0.8 and y % 1 <= 0.8
    ) + Counter(world=5000)
    assert (
        dict(collect_sorted_tuples(tiled.count_points(_points(spark, coords))))
        == expected
    )
    assert tiled.border_loads(_points(spark, coords)).agg(F.sum("candidates")).first()[
        0
    ] < 3 * len(coords)
    joined_df = tiled.join(
        _points(spark, [(0.5, 0.5), (0.9, 0.9), (9001.0, 0.0), (None, 0.0)]), "left"
    )
    assert Counter(row.name for row in joined_df.collect()) == {
        "0 0": 1,
        "world": 2,
        None: 2,
    }


def test_tiles_are_refined_at_boundaries_with_high_point_density(spark):
    tiled = tile_layer(
        layer(
            spark,
            {
                "busy": [[make_box_ring(0.1, 0.1, 0.9, 0.9)]],
                "quiet": [[make_box_ring(5.1, 5.1, 5.9, 5.9)]],
            },
        )
    )
    grid_exprs = (
        "(id % 300 + 0.5D) / 300 AS longitude",
        "(id div 300 + 0.5D) / 300 AS latitude",
    )
    points_df = spark.range(90_000).selectExpr(*grid_exprs)
    (_, _, dense_before), sparse_before = collect_sorted_tuples(
        tiled.border_loads(points_df)
    )
    (_, _, dense_after), sparse_after = collect_sorted_tuples(
        tiled.fitted_to(points_df).border_loads(points_df)
    )
    assert dense_after < dense_before / 5 and sparse_after == sparse_before
    assert collect_sorted_tuples(tiled.count_points(points_df)) == [("busy", 240 * 240)]


GRID_CELLS = list(product(range(-12, 13), range(-9, 10)))


def test_geodesic_distance_matches_published_value(spark):
    flinders_peak = (-(37 + 57 / 60 + 3.7203 / 3600), 144 + 25 / 60 + 29.5244 / 3600)
    buninyong_df = _points(
        spark, [(143 + 55 / 60 + 35.3839 / 3600, -(37 + 39 / 60 + 10.1561 / 3600))]
    )
    miles = (
        geodesy.with_geodesic_miles(buninyong_df, flinders_peak, "miles").first().miles
    )
    assert miles * geodesy.METRES_PER_MILE == pytest.approx(54_972.271, abs=1e-3)


def test_geodesic_distance_along_equator_and_meridian(spark):
    distances_df = geodesy.with_geodesic_miles(
        _points(spark, [(90.0, 0.0), (0.0, 90.0)]), (0.0, 0.0), "miles"
    )
    metres = [row.miles * geodesy.METRES_PER_MILE for row in distances_df.collect()]
    assert metres == pytest.approx([6378137 * math.pi / 2, 10_001_965.729], abs=1e-3)


def test_distance_and_bearing_from_centre(spark):
    coords = [
        (-0.4543, 51.47),
        (0.2224, 51.5072),
        (-0.1276, 51.5072),
        (181.0, 0.0),
        (None, 51.0),
    ]
    actual = [
        tuple(row)[2:]
        for row in geography.with_distance_and_bearing(_points(spark, coords)).collect()
    ]
    assert actual[:2] == [
        pytest.approx(pair, abs=1e-6)
        for pair in [(14.332675, -1.749434), (15.099524, 1.568406)]
    ]
    assert actual[2:] == [(0.0, 0.0), (None, None), (None, None)]


def test_geodesic_distance_converges_worldwide(spark, duck):
    near_antipode = [(177.8, -51.5), (-178.1, -51.0), (179.9, -49.4), (178.5, -53.6)]
    coords = near_antipode + [
        (float(x), float(y))
        for x, y in product(range(-180, 181, 30), range(-90, 91, 15))
    ]
    duck.register("globe", _points(spark, coords).toArrow())
    expected = duck.sql(
        f"SELECT distance_to_center FROM {distance_and_bearing_sql('globe')} ORDER BY longitude, latitude"
    )
    actual = collect_sorted_tuples(
        geography.with_distance_and_bearing(_points(spark, coords))
    )
    assert [row[2] for row in actual] == pytest.approx(
        [row[0] for row in expected.fetchall()], rel=1e-8
    )


def test_reprojection_matches_grid_control_point(spark):
    reprojected_df = geodesy.reproject_points_to_wgs84(
        create_local_table(spark, [(530_000.0, 180_000.0)], "x double, y double")
    )
    assert tuple(reprojected_df.first()) == pytest.approx(
        (-0.12835394, 51.50399083), abs=1e-8
    )


def test_shape_reprojection_preserves_vertex_order(spark, tables, duck):
    reprojected_df = geography.noise_shapes_in_degrees(spark, tables)
    vertices_df = shapes.explode_vertices(reprojected_df).selectExpr(
        "contour_id",
        *shapes.VERTEX_POSITION,
        "noise_class",
        "x AS longitude",
        "y AS latitude",
    )
    assert_matches_sql(vertices_df, duck, REPROJECT_NOISE_CONTOURS)
    null_flags_df = reprojected_df.select(
        "contour_id", col("polygons").isNull().alias("shapeless")
    )
    assert_matches_sql(
        null_flags_df,
        duck,
        "SELECT contour_id, polygons IS NULL AS shapeless FROM noise_contours",
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 26, 0], ids=["broadcast", "shuffled"])
def test_left_join_with_mixed_shape_sizes_keeps_all_points(
    spark, tmp_path, broadcast_limit
):
    areas = {
        "region": [[make_box_ring(0, 0, 900, 900)]],
        "plot": [[make_box_ring(1, 1, 2, 2)]],
        "islet": [[make_box_ring(-3, -3, -2, -2)]],
    }
    points = [
        (1, 1.5, 1.5),
        (2, 500.0, 9.0),
        (3, -2.0, -2.5),
        (4, -9.0, 1.0),
        (4, -9.0, 1.0),
        (5, None, 1.0),
    ]
    create_local_table(
        spark, points, "id int, longitude double, latitude double"
    ).write.parquet(f"{tmp_path}/points")
    with configured(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        tiled = tile_layer(layer(spark, areas))
    joined_df = tiled.join(spark.read.parquet(f"{tmp_path}/points"), "left").fillna(
        {"name": "none"}
    )
    assert len(tiled.tile_sizes) > 1
    if broadcast_limit:
        assert get_physical_plan(joined_df).count("FileScan parquet") == 1
    expected_matches = [(1, "plot"), (1, "region"), (2, "region"), (3, "islet")]
    assert collect_sorted_tuples(joined_df, "id", "name") == [
        *expected_matches,
        (4, "none"),
        (4, "none"),
        (5, "none"),
    ]
