"""Full-batch gradient descent for least squares, using far fewer data passes than iterations.

Starting from w = 0, iteration t updates w by step / sqrt(t) times the residual b - A w, where A = X^T X / n
and b = X^T y / n. For any step size, every iterate therefore lies in the Krylov subspace spanned by b, A b,
A^2 b, ... The Lanczos process adds one basis vector per matrix-vector product, and the iterations are replayed
in that subspace. The basis is extended until the bound on the approximation error is negligible at every
iteration. A full step-size sweep with hundreds of iterations then needs only 10 to 30 products.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np

# Stopping criteria: the relative update size for convergence, and the weight norm for divergence.
CONVERGENCE_TOLERANCE = 0.001
DIVERGENCE_THRESHOLD = 1e12

# A replayed iteration is accepted only if its error bound, relative to the weight norm, is within this tolerance.
REPLAY_TOLERANCE = 1e-11

# Maximum number of basis vectors held in memory. A run that needs more restarts from its current weights.
MAX_DIRECTIONS = 64


class LeastSquaresProblem(Protocol):
    """The normal equations A w = b of a least-squares problem with at least one row."""

    @property
    def target(self) -> np.ndarray:
        """The right-hand side vector b."""

    def multiply(self, vectors: np.ndarray) -> np.ndarray:
        """Compute A v for a vector v, or for each row of a matrix."""


@dataclass
class DescentState:
    """The state of a gradient descent run for one step size.

    `error` bounds the distance between `weights` and those of standard gradient descent. `path` records the
    weights after each iteration when `keep_path` is set.
    """

    step: float
    weights: np.ndarray
    iterations: int = 0
    finished: bool = False
    error: float = 0.0
    path: list[np.ndarray] = field(default_factory=list)

    @property
    def diverged(self) -> bool:
        """Whether the weight norm exceeds `DIVERGENCE_THRESHOLD` or is NaN."""
        return not np.linalg.norm(self.weights) <= DIVERGENCE_THRESHOLD


def run_gradient_descent(
    problem: LeastSquaresProblem,
    steps: Sequence[float],
    max_iterations: int,
    keep_path: bool = False,
) -> list[DescentState]:
    """Run gradient descent from zero for each step size until it converges, diverges or reaches `max_iterations`."""
    runs = [
        DescentState(step, np.zeros_like(problem.target), finished=max_iterations < 1)
        for step in steps
    ]
    _advance_runs(problem, runs, problem.target, max_iterations, keep_path)
    for run in runs:
        while not run.finished:
            _advance_runs(
                problem,
                [run],
                problem.target - problem.multiply(run.weights),
                max_iterations,
                keep_path,
            )
    return runs


class _KrylovSubspace:
    """An orthonormal basis of the span of r, A r, A^2 r, ..., and the eigenpairs of A projected onto it."""

    def __init__(self, residual: np.ndarray):
        self.length = np.linalg.norm(residual)
        self.size = 0
        self._directions = np.zeros((MAX_DIRECTIONS + 1, len(residual)))
        self._directions[0] = residual / (self.length or 1)
        self._projection = np.zeros((MAX_DIRECTIONS, MAX_DIRECTIONS))

    @property
    def basis(self) -> np.ndarray:
        return self._directions[: self.size]

    def grow(self, problem: LeastSquaresProblem) -> None:
        product = problem.multiply(self._directions[self.size])
        self.size += 1
        coordinates = self.basis @ product
        orthogonal = product - coordinates @ self.basis
        # Reorthogonalize to remove basis components left by floating-point error.
        orthogonal -= (self.basis @ orthogonal) @ self.basis
        self._projection[self.size - 1, : self.size] = coordinates
        self.eigenvalues, self.eigenvectors = np.linalg.eigh(
            self._projection[: self.size, : self.size]
        )
        self.spill = np.linalg.norm(orthogonal)
        if self.spill <= np.finfo(float).eps * self.eigenvalues[-1]:
            self.spill = 0.0
        self._directions[self.size] = orthogonal / (self.spill or 1)


def _advance_runs(
    problem: LeastSquaresProblem,
    runs: list[DescentState],
    residual: np.ndarray,
    max_iterations: int,
    keep_path: bool,
) -> None:
    """Advance runs that share a residual to completion, or as far as a full-size subspace stays within tolerance."""
    span = _KrylovSubspace(residual)
    while span.size < MAX_DIRECTIONS and not all(run.finished for run in runs):
        span.grow(problem)
        for run in (run for run in runs if not run.finished):
            updates, error, run.finished = _replay_in_subspace(
                span, run, max_iterations
            )
            if run.finished or span.size == MAX_DIRECTIONS:
                if keep_path:
                    run.path.extend(run.weights + updates @ span.basis)
                run.weights = run.weights + updates[-1] @ span.basis
                run.iterations += len(updates)
                run.error = error


@np.errstate(over="ignore", invalid="ignore")
def _replay_in_subspace(
    span: _KrylovSubspace, run: DescentState, max_iterations: int
) -> tuple[np.ndarray, float, bool]:
    """Return the accepted iterations' cumulative updates, the final error bound, and whether the run finished."""
    iterations = np.arange(run.iterations + 1, max_iterations + 1)
    learning_rates = run.step / np.sqrt(iterations)
    updates = _cumulative_updates(span, learning_rates)

    coords = span.basis @ run.weights
    norms = np.hypot(
        np.linalg.norm(coords + updates, axis=1),
        np.linalg.norm(run.weights - coords @ span.basis),
    )
    scales = np.maximum(norms, 1)
    step_norms = np.linalg.norm(np.diff(updates, axis=0, prepend=0), axis=1)
    converged = (iterations >= 2) & (step_norms < CONVERGENCE_TOLERANCE * scales)
    n_needed = 1 + np.argmax(
        converged | ~(norms <= DIVERGENCE_THRESHOLD) | (iterations == max_iterations)
    )

    errors = _error_bounds(span, learning_rates, updates, run.error)
    within_tolerance = errors <= REPLAY_TOLERANCE * scales
    within_tolerance[: span.size] = True
    n_accepted = min(n_needed, np.argmin(np.append(within_tolerance, False)))
    return updates[:n_accepted], errors[n_accepted - 1], bool(n_accepted == n_needed)


def _cumulative_updates(
    span: _KrylovSubspace, learning_rates: np.ndarray
) -> np.ndarray:
    """Return the cumulative weight update after each iteration, in subspace coordinates."""
    # Along an eigenvector, each iteration multiplies the residual by 1 - learning_rate * eigenvalue.
    factors = np.vstack(
        [
            span.length * span.eigenvectors[0],
            1 - np.outer(learning_rates, span.eigenvalues),
        ]
    )
    residuals = np.cumprod(factors, axis=0)
    updates = np.cumsum(learning_rates[:, None] * residuals[:-1], axis=0)
    # Overshooting causes catastrophic cancellation in that sum, so derive those updates from the residual change.
    overshoots = learning_rates[0] * span.eigenvalues > 1
    updates[:, overshoots] = (
        residuals[0, overshoots] - residuals[1:, overshoots]
    ) / span.eigenvalues[overshoots]
    return updates @ span.eigenvectors.T


def _error_bounds(
    span: _KrylovSubspace,
    learning_rates: np.ndarray,
    updates: np.ndarray,
    initial_error: float,
) -> np.ndarray:
    """Bound the distance between the exact and replayed weights after each iteration.

    A maps only the newest basis vector outside the subspace, and descent takes `span.size` iterations
    to reach that vector. An iteration that overshoots amplifies earlier errors.
    """
    truncation_errors = (
        learning_rates * span.spill * np.abs(np.append(0, updates[:-1, -1]))
    )
    truncation_errors[: span.size] = 0
    largest_eigenvalue = span.eigenvalues[-1] + span.spill * abs(
        span.eigenvectors[-1, -1]
    )
    amplification = np.cumprod(np.maximum(1, learning_rates * largest_eigenvalue - 1))
    return amplification * (
        initial_error + np.cumsum(truncation_errors / amplification)
    )
