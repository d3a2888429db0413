"""Cumulative-link ordinal regression on sparse features.

A single weight vector gives each row a latent score, and P(grade > k) = sigmoid(score - threshold[k]).
"""

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3
_MIN_THRESHOLD_GAP = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each row and k. Each row sums to its expected grade."""
    return sigmoid(scores[:, None] - thresholds)


def _grade_tail_probabilities(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(grade >= g) and P(grade > g) for each row's observed grade g."""
    return sigmoid(scores - thresholds[grades]), sigmoid(
        scores - thresholds[grades + 1]
    )


def _update_thresholds(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> None:
    """Apply one damped Newton step to each threshold in place, keeping it between its neighbours."""
    for k in range(1, len(thresholds) - 1):
        p_lower, p_upper = (
            sigmoid(scores[grades == grade] - thresholds[k]) for grade in (k - 1, k)
        )
        lower_term, upper_term = 1 / np.expm1(
            np.minimum(np.diff(thresholds[k - 1 : k + 2]), 50)
        )
        gradient = (
            p_lower.sum()
            + len(p_lower) * lower_term
            - (1 - p_upper).sum()
            - len(p_upper) * upper_term
        )
        curvature = (
            p_lower @ (1 - p_lower)
            + p_upper @ (1 - p_upper)
            + len(p_lower) * lower_term * (1 + lower_term)
            + len(p_upper) * upper_term * (1 + upper_term)
        )
        updated = thresholds[k] + np.clip(gradient / (curvature + 1e-9), -1, 1)
        thresholds[k] = np.clip(
            updated,
            thresholds[k - 1] + _MIN_THRESHOLD_GAP,
            thresholds[k + 1] - _MIN_THRESHOLD_GAP,
        )


def _find_scale_factor(
    scores: np.ndarray,
    grades: np.ndarray,
    thresholds: np.ndarray,
    l1_total: float,
    l2_total: float,
) -> float:
    """Choose a common scale factor for the weights and upper thresholds, which coordinate steps rescale only slowly.

    `l1_total` and `l2_total` are the current values of the two penalty terms.
    """

    def objective(factor: float) -> float:
        p_at_least, p_above = _grade_tail_probabilities(
            factor * scores, grades, np.append(thresholds[:2], factor * thresholds[2:])
        )
        return (
            np.log(np.maximum(p_at_least - p_above, 1e-300)).sum()
            - l1_total * factor
            - l2_total * factor**2
        )

    return max((1.0, 0.95, 1.05, 1.2), key=objective)


def fit(
    feature_rows: list[np.ndarray],
    grades: np.ndarray,
    grade_count: int,
    l1_penalties: np.ndarray,
    l2_penalty: float,
    feature_values: list[np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood by coordinate ascent, returning signed weights and increasing thresholds.

    For each feature, `feature_rows` holds the indices of the rows that have it, `feature_values` its values in
    those rows (1 by default), and `l1_penalties` its L1 penalty.
    """
    feature_values = feature_values or [np.ones(len(rows)) for rows in feature_rows]
    cum_counts = np.cumsum(np.bincount(grades, minlength=grade_count) + 0.5)
    thresholds = np.concatenate(
        [
            [-np.inf],
            np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])),
            [np.inf],
        ]
    )
    weights = np.zeros(len(feature_rows))
    scores = np.zeros(len(grades))
    nonempty_features = [
        (feature, *column)
        for feature, column in enumerate(zip(feature_rows, feature_values, strict=True))
        if len(column[0])
    ]
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for feature, rows, values in nonempty_features:
            p_at_least, p_above = _grade_tail_probabilities(
                scores[rows], grades[rows], thresholds
            )
            gradient = (1 - p_at_least - p_above) @ values - l2_penalty * weights[
                feature
            ]
            curvature = (
                p_at_least * (1 - p_at_least) + p_above * (1 - p_above)
            ) @ values**2 + l2_penalty
            # Soft thresholding: the L1 penalty shrinks a weight towards zero from either side, but never past it.
            shrinkage = min(
                max(gradient + curvature * weights[feature], -l1_penalties[feature]),
                l1_penalties[feature],
            )
            step = min(max((gradient - shrinkage) / curvature, -1), 1)
            weights[feature] += step
            scores[rows] += step * values
        if np.abs(weights - previous_weights).max(initial=0) < _TOLERANCE:
            break
        _update_thresholds(scores, grades, thresholds)
        factor = _find_scale_factor(
            scores,
            grades,
            thresholds,
            l1_penalties @ np.abs(weights),
            l2_penalty * weights @ weights / 2,
        )
        weights, scores, thresholds[2:] = (
            factor * weights,
            factor * scores,
            factor * thresholds[2:],
        )
    return weights, thresholds[1:-1]
