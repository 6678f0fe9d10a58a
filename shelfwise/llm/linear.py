"""Fitting routines for the text classifiers: linear SVM, Platt scaling and isotonic regression."""

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


def sigmoid(x):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit_svm(
    rows: Sequence[SparseRow],
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    epochs: int = 12,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on (indices, values) rows and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008). Two out of every three epochs iterate over
    the support vectors only.
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    signs = np.where(is_positive, 1.0, -1.0)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for epoch in range(epochs):
        for i in rng.permutation(np.flatnonzero(duals) if epoch % 3 else len(rows)):
            indices, values = rows[i]
            gradient = signs[i] * (weights[indices] @ values) - 1 + ridge * duals[i]
            if gradient < 0 or duals[i] > 0:
                step = max(-duals[i], -gradient / (values @ values + ridge))
                duals[i] += step
                weights[indices] += step * signs[i] * values
    return weights


def _smooth_labels(is_positive: np.ndarray) -> np.ndarray:
    """Smooth binary labels (Platt, 1999) so small samples never yield probabilities of 0 or 1."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )


def fit_platt_scale(margins: np.ndarray, is_positive: np.ndarray) -> float:
    """Grid-search the positive scale that maps ``margins`` to log odds with the lowest log loss."""
    scales = np.geomspace(1e-3, 1e3, 300)
    targets = _smooth_labels(is_positive)
    losses = [
        np.sum(np.logaddexp(0, s * margins) - targets * s * margins) for s in scales
    ]
    return scales[np.argmin(losses)]


def fit_isotonic(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the knots of an isotonic regression from ``scores`` to positive-class probability.

    Uses the pool adjacent violators algorithm. Empty input gives a constant probability of 0.5.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    label_sums, weight_sums = (
        np.bincount(inverse, w)
        for w in (weights * _smooth_labels(is_positive), weights)
    )
    pools = []
    for high, label_sum, weight_sum in zip(
        unique_scores, label_sums, weight_sums, strict=True
    ):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= label_sum / weight_sum:
            low, _, prev_label_sum, prev_weight_sum = pools.pop()
            label_sum, weight_sum = (
                label_sum + prev_label_sum,
                weight_sum + prev_weight_sum,
            )
        pools.append((low, high, label_sum, weight_sum))
    knots = [
        (bound, label_sum / weight_sum)
        for *bounds, label_sum, weight_sum in pools
        for bound in bounds
    ]
    return np.array(knots or [(0.0, 0.5)]).T
