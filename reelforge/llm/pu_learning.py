"""Non-negative positive-unlabelled (nnPU) learning of a sparse linear classifier (Kiryo et al., NeurIPS 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_INITIAL_LEARNING_RATE = 0.2


class SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(feature_indices: list, values: list | None = None) -> SparseFeatures:
        """Build a matrix from each row's feature indices and values. Values default to 1."""
        rows = np.repeat(
            np.arange(len(feature_indices)),
            [len(indices) for indices in feature_indices],
        )
        columns = np.concatenate([np.zeros(0, np.int64), *feature_indices]).astype(
            np.int64
        )
        return SparseFeatures(
            len(feature_indices),
            rows,
            columns,
            np.concatenate(values) if values else np.ones(len(rows)),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's linear score. The last weight is the intercept."""
        return (
            np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)
            + weights[-1]
        )

    def gradient(self, margin_gradients: np.ndarray, n_features: int) -> np.ndarray:
        """Compute the gradient of the mean loss from each row's loss derivative with respect to its margin."""
        feature_gradients = np.bincount(
            self.columns, margin_gradients[self.rows] * self.values, n_features
        )
        return np.append(feature_gradients, margin_gradients.sum()) / self.n_rows


def sigmoid(margin):
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def risk_gradient(
    positives: SparseFeatures,
    unlabelled: SparseFeatures,
    weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the estimated risk, or the negated negative-class risk gradient if that risk is below zero."""
    positive_margins = positives.margins(weights)
    unlabelled_margins = unlabelled.margins(weights)
    n_features = len(weights) - 1
    negative_risk_gradient = unlabelled.gradient(
        sigmoid(unlabelled_margins), n_features
    )
    negative_risk_gradient -= prior * positives.gradient(
        sigmoid(positive_margins), n_features
    )
    if (
        np.logaddexp(0, unlabelled_margins).mean()
        < prior * np.logaddexp(0, positive_margins).mean()
    ):
        return -negative_risk_gradient
    return negative_risk_gradient + prior * positives.gradient(
        sigmoid(positive_margins) - 1, n_features
    )


def fit_positive_unlabelled(
    positives: SparseFeatures,
    unlabelled: SparseFeatures,
    n_features: int,
    prior: float,
    l1_penalty: float = 0.3,
    n_steps: int = 200,
) -> np.ndarray:
    """Fit a logistic classifier on positive and unlabelled examples and return its weights, intercept last.

    ``prior`` is the fraction of unlabelled rows that are positive. The negative-class risk is therefore the loss
    from labelling them all negative, minus ``prior`` times the same loss on the positives. An estimate below zero
    indicates overfitting, so that step performs gradient ascent on it instead. The optimiser is Adam.

    Feature weights are constrained to be non-negative, so benign features cannot offset a positive signal.
    L1 regularisation of strength ``l1_penalty``, scaled relative to one positive example's loss, keeps the
    weights of spurious features at zero.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        gradient = risk_gradient(positives, unlabelled, weights, prior)
        gradient[:-1] += l1_penalty * prior / positives.n_rows

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _INITIAL_LEARNING_RATE * (1 - step / n_steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
