"""Logistic regression on a bounded sample with a small number of features."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights by minimizing the L2-regularized mean logistic loss with Newton's method.

    Every row is treated as a positive example, so negative examples must be passed with negated features.
    Returns all-zero weights for empty input.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -features @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    n_rows, n_features = features.shape
    weights = np.zeros(n_features)
    while n_rows:
        residuals = sigmoid(-features @ weights)
        gradient = l2_penalty * weights - features.T @ residuals / n_rows
        hessian = (
            features.T * (residuals * (1 - residuals))
        ) @ features / n_rows + l2_penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if step @ gradient < 1e-12:
            break
    return weights
