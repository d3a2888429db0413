"""Tests comparing the spatial join of two polygon layers with a brute-force pairwise intersection check."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rentlens.operators.lookups import BROADCAST_LIMIT_SETTING, HOT_KEY_ROWS_SETTING
from rentlens.operators.overlay import find_intersecting_pairs, tile_edges
from tests import plane
from tests.support import (
    make_box_ring,
    configured,
    layer,
    get_physical_plan,
    ring,
    collect_sorted_tuples,
)


def _create_layer_dfs(spark, left: dict, right: dict):
    return layer(spark, left), layer(spark, right).withColumnRenamed("name", "other")


def _find_intersecting_pairs(left: dict, right: dict) -> list[tuple]:
    return sorted(
        (a, b)
        for a, shape_a in left.items()
        for b, shape_b in right.items()
        if plane.shapes_intersect(shape_a, shape_b)
    )


def _generate_star_shapes(
    seed: int, count: int, extent: float, snap=float
) -> dict[str, list]:
    """Generate concave shapes of widely varying sizes, some with a hole or a second polygon."""
    rng, shapes = random.Random(seed), {}
    for i in range(count):
        x = rng.uniform(-extent, extent)
        y = rng.uniform(-extent, extent)
        size = extent * rng.choice((0.04, 0.1, 0.5))
        polygon = [plane.generate_star_ring(rng, x, y, 0.8 * size, size, snap)]
        polygon += [
            plane.generate_star_ring(rng, x, y, 0.4 * size, 0.6 * size, snap)
        ] * (size > 0.3 * extent)
        second_polygon = [
            plane.generate_star_ring(rng, x + 3 * size, y, size / 2, size, snap)
        ]
        shapes[f"{seed}/{i}"] = [polygon] if i % 5 else [polygon, second_polygon]
    return shapes


def test_intersection_handles_touching_nesting_and_holes(spark):
    left = {
        "frame": [[make_box_ring(0, 0, 8, 8), make_box_ring(2, 2, 6, 6)]],
        "far": [[make_box_ring(90, 90, 91, 91)]],
        None: None,
    }
    intersecting = {
        "same": left["frame"],
        "within": [[make_box_ring(0.5, 0.5, 1, 1)]],
        "around": [[make_box_ring(-9, -9, 19, 19)]],
        "across": [[make_box_ring(-1, 0.5, 9, 1)]],
        "at a corner": [[make_box_ring(8, 8, 9, 9)]],
        "along a side": [[make_box_ring(8, 3, 9, 4)[::-1]]],
        "with a tip": [[ring((4, 8), (5, 9), (3, 9))]],
        "on the hole's rim": [[ring((3, 3), (6, 4), (3, 5))]],
        "by its second ring": [
            [make_box_ring(30, 30, 31, 31), make_box_ring(7, 7, 7.5, 7.5)]
        ],
    }
    disjoint = {
        "in the hole": [[make_box_ring(3, 3, 5, 5)]],
        "with a hole around it": [
            [make_box_ring(-9, -9, 19, 19), make_box_ring(-1, -1, 9, 9)]
        ],
        "in line": [[make_box_ring(8.001, 0, 9, 8)]],
        "null": None,
    }
    pairs_df = find_intersecting_pairs(
        *_create_layer_dfs(spark, left, intersecting | disjoint), "left"
    )
    assert collect_sorted_tuples(pairs_df) == [
        (None, None),
        ("far", None),
        *(("frame", name) for name in sorted(intersecting)),
    ]


@pytest.mark.parametrize(
    ("snap", "settings"),
    [(float, {}), (round, {BROADCAST_LIMIT_SETTING: 0, HOT_KEY_ROWS_SETTING: 5})],
)
def test_join_of_random_layers_matches_brute_force(spark, snap, settings):
    left = _generate_star_shapes(1, 40, 128, snap)
    right = _generate_star_shapes(2, 60, 128, snap)
    with configured(spark, settings):
        pairs_df = find_intersecting_pairs(*_create_layer_dfs(spark, left, right))
        assert collect_sorted_tuples(pairs_df) == _find_intersecting_pairs(left, right)
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(pairs_df))


def test_dense_tiles_are_subdivided(spark):
    left, right = (
        _generate_star_shapes(seed, 60, 0.01)
        | _generate_star_shapes(seed + 2, 10, 1000)
        for seed in (3, 4)
    )
    layer_dfs = _create_layer_dfs(spark, left, right)

    def count_candidate_pairs(split_threshold: int) -> int:
        tiles = tile_edges(*layer_dfs, split_threshold).groupBy(
            "_size", "_column", "_row"
        )
        return (
            tiles.agg((F.count("_left") * F.count("_right")).alias("pairs"))
            .agg(F.sum("pairs"))
            .first()[0]
        )

    assert count_candidate_pairs(1000) < count_candidate_pairs(10**12) / 10
    assert collect_sorted_tuples(
        find_intersecting_pairs(*layer_dfs, crowded_pairs=1000)
    ) == _find_intersecting_pairs(left, right)


def test_layers_without_shapes_produce_no_pairs(spark):
    assert (
        find_intersecting_pairs(*_create_layer_dfs(spark, {"null": None}, {})).collect()
        == []
    )
