"""Hyperparameter sweeps that fit on the training split and evaluate on the validation split.

Examples are rows of (review_id, split, label, features). A sweep reports metrics for every candidate without
selecting one. Its `rmse` is null if either split is empty or gradient descent diverged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.errors import rmse
from stargauge.functions.labels import TRAIN, VALIDATION
from stargauge.models.descent import DescentState, run_gradient_descent
from stargauge.models.forest import predict_forest, rmse_by_tree_count
from stargauge.models.forest_training import fit_forest, fit_forest_depths
from stargauge.models.moments import MAX_MOMENT_WIDTH, Moments, moments_by_group
from stargauge.models.optimum import solve_ridge
from stargauge.models.wide import wide_problem
from stargauge.operators.holdout import filter_train, filter_validation
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.scratch import cached
from stargauge.settings import DESCENT_ITERATIONS, SEED, TREE_BINS, TREE_DEPTH

SPLIT_COUNTS_SCHEMA = "n_train bigint, n_validation bigint"


@dataclass(frozen=True)
class LinearFit:
    """Gradient descent result for one step size, with the feature indices of its weights and its validation error."""

    run: DescentState
    features: np.ndarray
    n_train: int
    n_validation: int
    measured_error: float

    @property
    def has_weights(self) -> bool:
        """Whether the training split was non-empty and gradient descent did not diverge."""
        return self.n_train > 0 and not self.run.diverged

    @property
    def figures(self) -> tuple[int, int, float | None]:
        """The metrics tuple (n_train, n_validation, rmse)."""
        return (
            self.n_train,
            self.n_validation,
            self.measured_error if self.has_weights and self.n_validation else None,
        )

    def weight_table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Return the weights in the `linear_weights` schema. The result is empty if `has_weights` is False."""
        table = pa.table(
            {
                "feature_index": self.features.astype(np.int32),
                "weight": self.run.weights,
            }
        )
        weights = spark.createDataFrame(table if self.has_weights else table[:0])
        return weights.select(
            F.lit(model_name).alias("model_name"), "feature_index", "weight"
        )


def fit_steps(
    examples: DataFrame,
    width: int,
    steps: Sequence[float],
    max_iterations: int = DESCENT_ITERATIONS,
) -> list[LinearFit]:
    """Run gradient descent for each step size, sharing passes over the data across all runs."""
    if width <= MAX_MOMENT_WIDTH:
        return _fit_from_moments(
            *_compute_split_moments(examples, width), width, steps, max_iterations
        )
    with wide_problem(filter_train(examples), width) as problem:
        runs = run_gradient_descent(problem, steps, max_iterations)
        n_validation, errors = problem.validate(
            filter_validation(examples), np.array([run.weights for run in runs])
        )
    return [
        LinearFit(run, problem.features, problem.count, n_validation, error)
        for run, error in zip(runs, errors)
    ]


def sweep_steps(
    examples: DataFrame,
    width: int,
    steps: Sequence[float],
    max_iterations: int = DESCENT_ITERATIONS,
) -> DataFrame:
    """Run `fit_steps` and return (step, n_train, n_validation, rmse) for each step size."""
    rows = [
        (fit.run.step, *fit.figures)
        for fit in fit_steps(examples, width, steps, max_iterations)
    ]
    return create_small_dataframe(
        examples.sparkSession, rows, f"step double, {SPLIT_COUNTS_SCHEMA}, rmse double"
    )


def sweep_cutoffs(
    examples: DataFrame,
    width: int,
    cutoff_years: Sequence[int],
    step: float,
    max_iterations: int = DESCENT_ITERATIONS,
) -> DataFrame:
    """Return (cutoff_year, n_train, n_validation, rmse) for examples that have a `review_year` and no split.

    A single pass aggregates the moments of each period between consecutive cutoffs. The training and
    validation moments for each cutoff are sums over those periods.
    """
    years = sorted(set(cutoff_years))
    period_index = reduce(
        add, ((F.col("review_year") >= year).cast("int") for year in years)
    )
    period_moments = moments_by_group(examples, period_index, len(years) + 1, width)
    rows = []
    for n_train_periods, year in enumerate(years, 1):
        train = reduce(add, period_moments[:n_train_periods])
        validation = reduce(add, period_moments[n_train_periods:])
        rows.append(
            (
                year,
                *_fit_from_moments(train, validation, width, [step], max_iterations)[
                    0
                ].figures,
            )
        )
    return create_small_dataframe(
        examples.sparkSession,
        rows,
        f"cutoff_year int, {SPLIT_COUNTS_SCHEMA}, rmse double",
    )


def compute_learning_curve(
    examples: DataFrame,
    width: int,
    step: float,
    max_iterations: int = DESCENT_ITERATIONS,
) -> DataFrame:
    """Return (iteration, train_rmse, validation_rmse, weight_norm) after each iteration of a gradient descent run."""
    train, validation = _compute_split_moments(examples, width)
    rows = []
    if train.count:
        [run] = run_gradient_descent(train, [step], max_iterations, keep_path=True)
        weight_history = np.reshape(run.path, (run.iterations, width))
        validation_rmse = (
            validation.rmse(weight_history)
            if validation.count
            else [None] * len(weight_history)
        )
        rows = zip(
            range(1, len(weight_history) + 1),
            train.rmse(weight_history),
            validation_rmse,
            np.linalg.norm(weight_history, axis=1),
        )
    schema = (
        "iteration int, train_rmse double, validation_rmse double, weight_norm double"
    )
    return create_small_dataframe(examples.sparkSession, rows, schema)


def sweep_penalties(
    examples: DataFrame, width: int, penalties: Sequence[float]
) -> DataFrame:
    """Solve ridge regression to convergence and return (penalty, n_train, n_validation, objective, rmse)."""
    with wide_problem(filter_train(examples), width) as problem:
        weights, improvements = solve_ridge(problem, penalties)
        n_validation, errors = problem.validate(filter_validation(examples), weights)
    results = zip(problem.label_square - improvements, errors)
    if not problem.count or not n_validation:
        results = [(None, None)] * len(penalties)
    rows = [
        (penalty, problem.count, n_validation, *result)
        for penalty, result in zip(penalties, results)
    ]
    return create_small_dataframe(
        examples.sparkSession,
        rows,
        f"penalty double, {SPLIT_COUNTS_SCHEMA}, objective double, rmse double",
    )


def fit_forest_sizes(
    examples: DataFrame,
    width: int,
    sizes: Sequence[int],
    seed: int = SEED,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the largest random forest, and (num_trees, n_train, n_validation, rmse) for each size.

    Trees are sampled independently, so each smaller forest is a prefix of the largest one.
    """
    with cached(examples.select("review_id", "split", "label", "features")) as examples:
        counts = _count_split_rows(examples)
        nodes = fit_forest(
            filter_train(examples), width, max(sizes), max_depth, max_bins, seed
        )
        curve = rmse_by_tree_count(filter_validation(examples), nodes, width)
        errors = dict(
            curve.filter(F.col("num_trees").isin(*sizes))
            .select("num_trees", "rmse")
            .collect()
        )
    rows = [(size, *counts, errors.get(size)) for size in sizes]
    return nodes, create_small_dataframe(
        examples.sparkSession,
        rows,
        f"num_trees int, {SPLIT_COUNTS_SCHEMA}, rmse double",
    )


def sweep_forest_sizes(
    examples: DataFrame,
    width: int,
    sizes: Sequence[int],
    seed: int = SEED,
    **tree_params: int,
) -> DataFrame:
    """Run `fit_forest_sizes` and return only the validation metrics."""
    return fit_forest_sizes(examples, width, sizes, seed, **tree_params)[1]


def sweep_tree_shapes(
    examples: DataFrame,
    width: int,
    depths: Sequence[int],
    bin_counts: Sequence[int],
    num_trees: int,
    seed: int = SEED,
) -> DataFrame:
    """Return a forest's training and validation RMSE for each depth and bin count, fitting once per bin count."""
    rows = []
    with cached(examples.select("review_id", "split", "label", "features")) as examples:
        counts = _count_split_rows(examples)
        for max_bins in bin_counts:
            forests = fit_forest_depths(
                filter_train(examples), width, num_trees, depths, max_bins, seed
            )
            for max_depth, nodes in zip(depths, forests):
                by_split = predict_forest(examples, nodes, width).groupBy("split")
                errors = dict(by_split.agg(rmse()).collect()) if all(counts) else {}
                rows.append(
                    (
                        max_depth,
                        max_bins,
                        *counts,
                        errors.get(TRAIN),
                        errors.get(VALIDATION),
                    )
                )
    schema = f"max_depth int, max_bins int, {SPLIT_COUNTS_SCHEMA}, train_rmse double, validation_rmse double"
    return create_small_dataframe(examples.sparkSession, rows, schema)


def _count_split_rows(examples: DataFrame) -> tuple[int, int]:
    counts = dict(examples.groupBy("split").count().collect())
    return counts.get(TRAIN, 0), counts.get(VALIDATION, 0)


def _compute_split_moments(examples: DataFrame, width: int) -> list[Moments]:
    return moments_by_group(examples, F.col("split") == VALIDATION, 2, width)


def _fit_from_moments(
    train: Moments,
    validation: Moments,
    width: int,
    steps: Sequence[float],
    max_iterations: int,
) -> list[LinearFit]:
    runs = (
        run_gradient_descent(train, steps, max_iterations)
        if train.count
        else [DescentState(step, np.zeros(width)) for step in steps]
    )
    errors = (
        (
            validation.rmse(run.weights)
            if validation.count and not run.diverged
            else np.nan
        )
        for run in runs
    )
    return [
        LinearFit(run, np.arange(width), train.count, validation.count, error)
        for run, error in zip(runs, errors)
    ]
