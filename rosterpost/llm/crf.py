"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

A tag sequence has weight ``exp(sum of unary scores of tagged tokens + coupling * adjacent tagged pairs)``.
With two tags, a single coupling weight is as expressive as a full transition matrix. Sequences are
concatenated, and ``has_previous`` marks the tokens that have a predecessor in the same sequence.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 50


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor that all preceding tokens contribute to each token's odds.

    The recurrence is applied to all tokens at once, then reapplied wherever a predecessor has changed.
    This converges to the result of a sequential pass, in few iterations because influence decays quickly.
    """
    messages = np.ones(len(odds))
    stale = np.arange(1, len(odds))
    while len(stale):
        previous_odds = odds[stale - 1] * messages[stale - 1]
        updated = (1 + transitions[stale] * previous_odds) / (1 + previous_odds)
        changed = np.abs(updated - messages[stale]) > 1e-12 * updated
        messages[stale] = updated
        stale = stale[changed & (stale < len(odds) - 1)] + 1
    return messages


class Marginals(NamedTuple):
    """Probabilities that each token is tagged (``tagged``) and that both it and its predecessor are (``continues``)."""

    tagged: np.ndarray
    continues: np.ndarray
    log_partition: float


def forward_backward(
    unary_scores: np.ndarray, has_previous: np.ndarray, coupling: float
) -> Marginals:
    """Compute exact marginals. ``has_previous`` must be false for the first token of every sequence."""
    odds = np.exp(np.clip(unary_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(
        has_previous, np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)), 1.0
    )
    forward_odds = odds * _forward_messages(odds, transitions)
    posterior_odds = (
        forward_odds
        * _forward_messages(odds[::-1], np.roll(transitions[::-1], 1))[::-1]
    )
    tag_probs = posterior_odds / (1 + posterior_odds)
    previous_odds = np.roll(forward_odds, 1) * transitions * has_previous
    return Marginals(
        tag_probs,
        tag_probs * previous_odds / (1 + previous_odds),
        float(np.log1p(forward_odds).sum()),
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex objective returning ``(loss, gradient)``, using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(200):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.abs(gradient).max())
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(params - direction))[
            0
        ] > loss - 1e-4 * direction @ gradient:
            direction /= 2
        params = params - direction
        if loss - trial[0] <= 1e-5 * abs(loss):
            break
        history.append((-direction, trial[1] - gradient))
        loss, gradient = trial
    return params


class LinearChainCRF(NamedTuple):
    """A fitted CRF model. Each token is a row of feature indices, where -1 means no feature."""

    weights: np.ndarray
    bias: float
    coupling: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's unary score: its log odds without the influence of adjacent tags."""
        return self.bias + np.append(self.weights, 0)[features].sum(1)


def fit_crf(
    features: np.ndarray,
    has_previous: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    penalty: float,
) -> LinearChainCRF:
    """Fit a CRF to the boolean ``tags`` by maximum likelihood with L2 regularization."""
    token_indices, columns = np.nonzero(features >= 0)
    feature_indices = features[token_indices, columns]
    n_tagged_pairs = (tags & np.roll(tags, 1) & has_previous).sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = params[-2:]
        unary_scores = bias + np.bincount(
            token_indices, params[feature_indices], len(tags)
        )
        marginals = forward_backward(unary_scores, has_previous, coupling)
        residuals = marginals.tagged - tags
        weight_gradient = np.bincount(
            feature_indices, residuals[token_indices], n_features
        )
        gradient = np.append(
            weight_gradient,
            [residuals.sum(), marginals.continues.sum() - n_tagged_pairs],
        )
        gold_score = (
            np.minimum(unary_scores[tags], _MAX_LOG_ODDS).sum()
            + min(coupling, _MAX_LOG_ODDS) * n_tagged_pairs
        )
        return (
            marginals.log_partition - gold_score + penalty / 2 * params @ params,
            gradient + penalty * params,
        )

    params = _minimize_lbfgs(objective, np.zeros(n_features + 2))
    return LinearChainCRF(params[:-2], *params[-2:].tolist())
