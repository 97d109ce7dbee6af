"""Multinomial logistic regression on sparse binary features, for samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format: the ``row`` and ``feature`` of each nonzero."""

    n_rows: int
    row: np.ndarray
    feature: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector in ``weights`` with each row of this matrix."""
        return np.stack(
            [np.bincount(self.row, w[self.feature], self.n_rows) for w in weights]
        )

    def take(self, row_mask: np.ndarray) -> SparseBinaryMatrix:
        """Select the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.row]
        new_row_ids = np.cumsum(row_mask) - 1
        return SparseBinaryMatrix(
            int(row_mask.sum()),
            new_row_ids[self.row[entry_mask]],
            self.feature[entry_mask],
        )


def predict_probabilities(
    matrix: SparseBinaryMatrix, weights: np.ndarray
) -> np.ndarray:
    """Return class probabilities with shape ``(n_classes, n_rows)``.

    ``weights`` has one row per class, with the intercept in the last column.
    """
    return _softmax(matrix.times(weights) + weights[:, -1:])


def fit_weights(
    matrix: SparseBinaryMatrix,
    labels: np.ndarray,
    n_classes: int,
    n_features: int,
    ridge: float = 1e-5,
) -> np.ndarray:
    """Minimise mean cross-entropy plus an L2 penalty of ``ridge`` times half the squared weights."""
    one_hot_labels = np.eye(n_classes)[:, labels]
    transposed = SparseBinaryMatrix(n_features, matrix.feature, matrix.row)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            predict_probabilities(matrix, weights) - one_hot_labels
        ) / matrix.n_rows
        return (
            np.column_stack([transposed.times(errors), errors.sum(axis=1)])
            + ridge * weights
        )

    return _minimize_with_adam(
        compute_gradient, np.zeros((n_classes, n_features + 1)), rate=0.3
    )


def calibrate_weights(
    weights: np.ndarray, matrix: SparseBinaryMatrix, labels: np.ndarray, shifted: int
) -> np.ndarray:
    """Calibrate on held-out rows with temperature scaling and a bias for the class ``shifted``."""
    one_hot_labels = np.eye(len(weights))[:, labels]
    logits = matrix.times(weights) + weights[:, -1:]
    shift_mask = np.eye(len(weights))[:, [shifted]]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = _softmax(params[0] * logits + params[1] * shift_mask) - one_hot_labels
        return (
            np.array([(errors * logits).sum(), errors[shifted].sum()]) / matrix.n_rows
        )

    scale, shift = _minimize_with_adam(
        compute_gradient, np.array([1.0, 0.0]), rate=0.05
    )
    calibrated = scale * weights
    calibrated[shifted, -1] += shift
    return calibrated


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    rate: float,
    steps: int = 150,
) -> np.ndarray:
    """Run the Adam optimiser (Kingma and Ba) with a learning rate that decays linearly to zero."""
    first_moment = second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = params - rate * (1 - step / steps) * update
    return params
