"""Cumulative-link ordinal regression (McCullagh, 1980): P(grade > j) = sigmoid(dot(w, x) - threshold_j).

All thresholds share one weight vector. The gaps between thresholds are fitted in log space to keep them ordered.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product `X.T @ vector`."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > j) for each score (row) and threshold j (column)."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L2-regularised maximum likelihood. Ranks must be contiguous from 0."""
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / max(len(ranks), 1)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    if not len(thresholds):
        return np.zeros(features.shape[1]), thresholds
    initial_params = np.concatenate(
        [np.zeros(features.shape[1]), thresholds[:1], np.log(np.diff(thresholds))]
    )
    fitted_params = minimise(
        lambda params: penalised_loss(params, features, ranks, penalty), initial_params
    )
    return _unpack_parameters(fitted_params, features.shape[1])


def penalised_loss(
    params: np.ndarray, features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient."""
    weights, thresholds = _unpack_parameters(params, features.shape[1])
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    lower = edges[ranks] - scores
    upper = edges[ranks + 1] - scores
    gap_factors = -np.expm1(-np.diff(edges))[ranks]
    loss = np.sum(
        np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factors)
    )

    d_lower = _sigmoid(lower) + (1 / gap_factors - 1)
    d_upper = -_sigmoid(-upper) - (1 / gap_factors - 1)
    d_thresholds = (
        np.bincount(ranks, d_lower, len(edges))
        + np.bincount(ranks + 1, d_upper, len(edges))
    )[1:-1]
    d_threshold_params = np.cumsum(d_thresholds[::-1])[::-1] * np.append(
        1, np.diff(thresholds)
    )
    d_weights = penalty * weights - features.transposed_times(d_lower + d_upper)
    return loss + penalty / 2 * weights @ weights, np.concatenate(
        [d_weights, d_threshold_params]
    )


def minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= TOLERANCE * loss:
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _unpack_parameters(
    params: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    weights, first_threshold, log_gaps = np.split(params, [n_features, n_features + 1])
    return weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
