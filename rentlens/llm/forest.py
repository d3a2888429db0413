"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from rentlens.llm.ordinal import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `ridge` is the L2 regularisation term added to each leaf's Hessian."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.1
    bins: int = 64
    ridge: float = 3.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2; `leaves` are numbered last.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        tree_count, internal_node_count = self.features.shape
        tree_ids = np.arange(tree_count)
        node_ids = np.zeros((len(samples), tree_count), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.bias
            + self.leaves[tree_ids, node_ids - internal_node_count].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, bin_count: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and in the widest gaps, padded with infinity."""
    distinct = np.unique(values)
    edges = np.full(bin_count, np.inf)
    if len(distinct) > 1:
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: bin_count // 8]
        quantiles = np.quantile(
            values,
            np.linspace(0, 1, bin_count - 1 - bin_count // 8, endpoint=False),
            method="lower",
        )
        lower_indices = np.union1d(
            widest_gaps,
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2),
        )
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    node_count: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-child bin for each node in a level. The final bin means no split."""
    histogram_indices = node_ids * params.bins + binned
    left_residual, left_hessian = (
        np.stack(
            [
                np.bincount(row, weights, node_count * params.bins).reshape(
                    node_count, -1
                )
                for row in histogram_indices
            ],
            1,
        ).cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    split_scores = left_residual**2 / (left_hessian + params.ridge) + (
        total_residual - left_residual
    ) ** 2 / (total_hessian - left_hessian + params.ridge)
    gains = (
        split_scores - total_residual**2 / (total_hessian + params.ridge)
    ).reshape(node_count, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> GradientBoostedTrees:
    """Fit gradient-boosted trees with logistic loss. With no samples, the model always predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    leaf_count = 1 << params.depth
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    splits_shape = (params.trees, leaf_count - 1)
    model = GradientBoostedTrees(
        bias,
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((params.trees, leaf_count)),
    )
    logits = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        probs, node_ids = sigmoid(logits), np.zeros(len(samples), np.int64)
        residuals, hessians = labels - probs, probs * (1 - probs)
        for node_count in 1 << np.arange(params.depth):
            split_features, split_bins = _find_best_splits(
                binned, node_ids, node_count, residuals, hessians, params
            )
            model.features[tree, node_count - 1 : 2 * node_count - 1] = split_features
            model.thresholds[tree, node_count - 1 : 2 * node_count - 1] = edges[
                split_features, split_bins
            ]
            node_ids = 2 * node_ids + (
                binned[split_features[node_ids], sample_indices] > split_bins[node_ids]
            )
        leaf_residuals, leaf_hessians = (
            np.bincount(node_ids, weights, leaf_count)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            params.rate * leaf_residuals / (leaf_hessians + params.ridge)
        )
        logits += model.leaves[tree, node_ids]
    return model
