"""Exact nearest-neighbour search over integer points, using a geometric near-neighbour access tree (Brin, 1995).

Each node has a few split points, and every other point is assigned to the child of its nearest split point. The node
stores the distance range for each pair of split point and child. A query's distance to one split point therefore
bounds its distance to all children, and those that cannot contain the nearest neighbour are pruned.

Distances are square roots, so all bounds are rounded outwards and a child is pruned only if it is strictly too far.
Potential ties are therefore always compared by their exact integer squared distances.
"""

from dataclasses import dataclass

import numpy as np

DEGREE = 4

# Well above the rounding error of the square root of any 64-bit integer.
_DISTANCE_TOLERANCE = 1e-3


def _squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    differences = points - other
    return np.einsum("ij,ij->i", differences, differences)


def _distance_lower_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(sq_distances) - _DISTANCE_TOLERANCE)


def _distance_upper_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(sq_distances) + _DISTANCE_TOLERANCE)


@dataclass
class NearestNeighbourResult:
    """The nearest entry and its squared distance for each query, plus the total number of distance computations."""

    entries: np.ndarray
    squared_distances: np.ndarray
    comparisons: int = 0


@dataclass(frozen=True)
class Gnat:
    """A tree node. `low[i, j]` and `high[i, j]` bound the distances from split point i to split point j and child j."""

    entries: np.ndarray
    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list["Gnat | None"]

    @classmethod
    def of(cls, points: np.ndarray, degree: int = DEGREE) -> "Gnat":
        """Build a tree from at least one point. Duplicates are dropped, since ties go to the first occurrence."""
        entries = np.sort(np.unique(points, axis=0, return_index=True)[1])
        return cls._node(points[entries], entries, degree)

    @classmethod
    def _node(cls, points: np.ndarray, entries: np.ndarray, degree: int) -> "Gnat":
        split_indices, sq_distances = [0], _squared_distances(points, points[0])[None]
        while len(split_indices) < min(degree, len(points)):
            split_indices.append(int(sq_distances.min(axis=0).argmax()))
            sq_distances = np.vstack(
                [sq_distances, _squared_distances(points, points[split_indices[-1]])]
            )
        cluster_masks = [
            sq_distances.argmin(axis=0) == split for split in range(len(split_indices))
        ]
        low = _distance_lower_bound(
            np.column_stack(
                [sq_distances[:, mask].min(axis=1) for mask in cluster_masks]
            )
        )
        high = _distance_upper_bound(
            np.column_stack(
                [sq_distances[:, mask].max(axis=1) for mask in cluster_masks]
            )
        )
        child_masks = [mask & (sq_distances.min(axis=0) > 0) for mask in cluster_masks]
        children = [
            cls._node(points[mask], entries[mask], degree) if mask.any() else None
            for mask in child_masks
        ]
        return cls(entries[split_indices], points[split_indices], low, high, children)

    def nearest(self, queries: np.ndarray) -> NearestNeighbourResult:
        """Find the nearest entry for each query row, breaking ties by lowest index."""
        best = NearestNeighbourResult(
            np.zeros(len(queries), np.int64),
            np.full(len(queries), np.iinfo(np.int64).max),
        )
        self._search(queries, np.arange(len(queries)), best)
        return best

    def _search(
        self, queries: np.ndarray, query_ids: np.ndarray, best: NearestNeighbourResult
    ) -> None:
        # For each child and query, a lower bound on the distance to any point in the child.
        lower_bounds = np.zeros((len(self.entries), len(query_ids)))

        def find_active_queries(child_index: int) -> np.ndarray:
            return np.flatnonzero(
                lower_bounds[child_index]
                <= _distance_upper_bound(best.squared_distances[query_ids])
            )

        for split, (entry, point) in enumerate(
            zip(self.entries, self.splits, strict=True)
        ):
            rows = query_ids[active := find_active_queries(split)]
            sq_distances = _squared_distances(queries[rows], point)
            best_sq_distances = best.squared_distances[rows]
            is_better = (sq_distances < best_sq_distances) | (
                (sq_distances == best_sq_distances) & (entry < best.entries[rows])
            )
            best.entries[rows[is_better]], best.squared_distances[rows[is_better]] = (
                entry,
                sq_distances[is_better],
            )
            best.comparisons += len(rows)
            outer_gap = _distance_lower_bound(sq_distances) - self.high[split, :, None]
            inner_gap = self.low[split, :, None] - _distance_upper_bound(sq_distances)
            lower_bounds[:, active] = np.maximum(
                lower_bounds[:, active], np.maximum(outer_gap, inner_gap)
            )
        for child_index, child in enumerate(self.children):
            if child and len(active := find_active_queries(child_index)):
                child._search(queries, query_ids[active], best)
