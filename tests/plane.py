"""Brute-force planar geometry used as a reference for the distributed operators."""

import math
import random
from itertools import pairwise

from tests.support import ring


def get_vertices(closed_ring: list[dict]) -> list[tuple[float, float]]:
    return [(vertex["x"], vertex["y"]) for vertex in closed_ring]


def _cross_product(a, b, p) -> float:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _is_on_segment(a, b, p) -> bool:
    return _cross_product(a, b, p) == 0 and all(
        min(a[i], b[i]) <= p[i] <= max(a[i], b[i]) for i in (0, 1)
    )


def _ring_contains_point(closed_ring: list[dict], p) -> bool:
    def signed_angle(a, b) -> float:
        return math.atan2(
            _cross_product(p, a, b),
            (a[0] - p[0]) * (b[0] - p[0]) + (a[1] - p[1]) * (b[1] - p[1]),
        )

    return (
        abs(sum(signed_angle(a, b) for a, b in pairwise(get_vertices(closed_ring))))
        > math.pi
    )


def segments(shape: list) -> list[tuple]:
    return [
        pair
        for polygon in shape
        for closed_ring in polygon
        for pair in pairwise(get_vertices(closed_ring))
    ]


def contains_point(shape: list, p) -> bool:
    """Return whether the point is on a boundary or inside any polygon under the even-odd rule."""
    on_boundary = any(_is_on_segment(a, b, p) for a, b in segments(shape))
    return on_boundary or any(
        sum(_ring_contains_point(closed_ring, p) for closed_ring in polygon) % 2
        for polygon in shape
    )


def shapes_intersect(first: list, second: list) -> bool:
    """Return whether two shapes share at least one point."""
    edges_cross = any(
        _cross_product(a, b, c) * _cross_product(a, b, d) < 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
        for a, b in segments(first)
        for c, d in segments(second)
    )
    shape_pairs = ((first, second), (second, first))
    return edges_cross or any(
        contains_point(shape, vertex)
        for shape, other in shape_pairs
        for vertex, _ in segments(other)
    )


def generate_star_ring(
    rng: random.Random,
    x: float,
    y: float,
    min_radius: float,
    max_radius: float,
    snap=float,
) -> list[dict]:
    """Generate a star-shaped ring around (x, y) with a random winding order."""
    num_vertices = rng.randint(6, 14)
    polar_coords = [
        (2 * math.pi * i / num_vertices, rng.uniform(min_radius, max_radius))
        for i in range(num_vertices)
    ]
    vertices = [
        (snap(x + radius * math.cos(angle)), snap(y + radius * math.sin(angle)))
        for angle, radius in polar_coords
    ]
    return ring(*vertices[:: rng.choice((1, -1))])
