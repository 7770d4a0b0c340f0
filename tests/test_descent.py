"""Verify that replayed gradient descent matches the reference loop's weights with far fewer matrix products."""

import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

from stargauge.models import descent
from stargauge.models.descent import run_gradient_descent
from stargauge.models.optimum import solve_ridge
from tests.brute_force import compute_gradient_descent_path

STEP_SIZES = [0.01, 0.1, 1.0, 2.0, 10.0, 1000.0]


class MatrixProblem:
    def __init__(self, x, y):
        self.x = np.array(x, float)
        self.y = np.array(y, float)
        self.target = self.y @ self.x / len(y)
        self.n_products = 0

    def multiply(self, vectors):
        self.n_products += 1
        return vectors @ self.x.T @ self.x / len(self.y)


def generate_sparse_problem(seed):
    """Generate a regression problem with sparse, non-negative features that vary widely in frequency."""
    rng = np.random.default_rng(seed)
    x = rng.random((400, 300)) * (rng.random((400, 300)) < 1 / np.arange(1, 301) ** 0.7)
    return MatrixProblem(x, rng.integers(1, 6, 400))


def assert_matches_reference_descent(problem, runs, max_iterations):
    for run in runs:
        # Use longdouble because the reference loop itself loses precision in float64 when it overshoots.
        expected_path = compute_gradient_descent_path(
            problem.x.astype(np.longdouble), problem.y, run.step, max_iterations
        )
        assert run.iterations == len(expected_path)
        assert run.diverged == (np.linalg.norm(expected_path[-1]) > 1e12)
        for actual, expected in zip(
            [*run.path, run.weights], [*expected_path, expected_path[-1]], strict=True
        ):
            assert np.linalg.norm(actual - expected) <= 1e-10 * max(
                1, np.linalg.norm(expected)
            )


@pytest.mark.parametrize(
    "step, limit, iterations, weights",
    [
        (1.0, 1, 1, [1.333333, 1.666667]),
        (1.0, 2, 2, [1.254766, 1.745234]),
        (1.0, 1000, 25, [1.021956, 1.978044]),
        (0.01, 1000, 251, [0.343981, 0.439950]),
    ],
)
def test_descent_matches_known_values(step, limit, iterations, weights):
    [run] = run_gradient_descent(
        MatrixProblem([[1, 0], [0, 1], [1, 1]], [1, 2, 3]), [step], limit
    )
    assert run.iterations == iterations
    assert run.weights == pytest.approx(weights, abs=1e-6)


@pytest.mark.parametrize("seed", range(5))
def test_every_iteration_matches_reference(seed):
    problem = generate_sparse_problem(seed)
    runs = run_gradient_descent(problem, STEP_SIZES, 5000, keep_path=True)
    assert_matches_reference_descent(problem, runs, 5000)
    assert problem.n_products < 30 < max(run.iterations for run in runs)


def test_descent_continues_after_reaching_max_directions(monkeypatch):
    monkeypatch.setattr(descent, "MAX_DIRECTIONS", 3)
    problem = generate_sparse_problem(0)
    assert_matches_reference_descent(
        problem, run_gradient_descent(problem, STEP_SIZES, 200, keep_path=True), 200
    )


@pytest.mark.parametrize("overshoot", [3, 6, 9])
def test_descent_recovers_from_overshoot(overshoot):
    problem = generate_sparse_problem(1)
    step = overshoot / np.linalg.eigvalsh(problem.x.T @ problem.x / len(problem.y))[-1]
    [run] = run_gradient_descent(problem, [step], 5000, keep_path=True)
    assert not run.diverged
    assert_matches_reference_descent(problem, [run], 5000)


@pytest.mark.parametrize(
    "x, y", [([[0, 0]], [3]), ([[1, 2]], [0]), ([[1, 1], [1, 1]], [4, 2]), ([[]], [1])]
)
def test_degenerate_problems(x, y):
    problem = MatrixProblem(x, y)
    assert_matches_reference_descent(
        problem, run_gradient_descent(problem, STEP_SIZES, 300, keep_path=True), 300
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
@pytest.mark.parametrize("step", [0.1, 1.0])
def test_descent_matches_mllib(spark, step):
    problem = generate_sparse_problem(2)
    points_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(y, x) for x, y in zip(problem.x, problem.y)], 2
    )
    expected = LinearRegressionWithSGD.train(
        points_rdd, iterations=150, step=step
    ).weights.toArray()
    assert run_gradient_descent(problem, [step], 150)[0].weights == pytest.approx(
        expected, abs=1e-9
    )


def test_ridge_matches_closed_form_solution():
    problem = generate_sparse_problem(3)
    penalties = [0.1, 0.0001]
    x, y = problem.x, problem.y
    for penalty, weights, improvement in zip(
        penalties, *solve_ridge(problem, penalties)
    ):
        exact = np.linalg.solve(
            x.T @ x / len(y) + penalty * np.eye(x.shape[1]), problem.target
        )
        assert np.linalg.norm(weights - exact) <= 1e-7 * np.linalg.norm(exact)
        assert np.mean(y**2) - improvement == pytest.approx(
            np.mean((x @ exact - y) ** 2) + penalty * exact @ exact
        )


def test_ridge_requires_positive_penalty():
    with pytest.raises(ValueError, match="positive"):
        solve_ridge(generate_sparse_problem(0), [0.0])
