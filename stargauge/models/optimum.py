"""Conjugate gradient and QR solvers for linear models. Neither requires tuning a step size."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.models.descent import LeastSquaresProblem
from stargauge.runtime.arrays import to_lists, to_matrix
from stargauge.runtime.sizing import get_aggregation_task_count

# Ridge converges once the error bound on the weights, relative to their norm, is within this tolerance.
RIDGE_TOLERANCE = 1e-7

# Maximum fan-in of the tree aggregation: the number of tasks whose partial factors one task merges.
FACTORS_PER_MERGE = 128


def solve_ridge(
    problem: LeastSquaresProblem, penalties: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise mean squared error + penalty * |w|^2 by conjugate gradients, sharing each pass across penalties.

    Returns the weights (one row per penalty) and the reduction in each objective compared with w = 0.
    """
    penalties = np.asarray(penalties, float)
    if (penalties <= 0).any():
        raise ValueError("Ridge penalties must be positive.")
    residuals = np.tile(problem.target, (len(penalties), 1))
    weights = np.zeros_like(residuals)
    directions = residuals.copy()
    while True:
        squared_norms = np.vecdot(residuals, residuals)
        # No eigenvalue is below the penalty, so |residual| / penalty bounds the error of the weights.
        active = np.sqrt(squared_norms) / penalties > RIDGE_TOLERANCE * np.linalg.norm(
            weights, axis=1
        )
        if not active.any():
            return weights, np.vecdot(weights, problem.target + residuals)
        products = (
            problem.multiply(directions[active])
            + penalties[active, None] * directions[active]
        )
        alphas = (squared_norms[active] / np.vecdot(directions[active], products))[
            :, None
        ]
        weights[active] += alphas * directions[active]
        residuals[active] -= alphas * products
        betas = (
            np.vecdot(residuals[active], residuals[active]) / squared_norms[active]
        )[:, None]
        directions[active] = residuals[active] + betas * directions[active]


@dataclass(frozen=True)
class QRFactor:
    """The triangular factor R of [X, y] = Q R. For any weights, it gives the same squared error as the full data."""

    matrix: np.ndarray
    count: int

    def shortest_solution(self) -> np.ndarray:
        """Return the minimum-norm least-squares weights."""
        return np.linalg.lstsq(self.matrix[:, :-1], self.matrix[:, -1], rcond=1e-12)[0]

    def rmse(self, weights: np.ndarray) -> float:
        """Return the root mean squared error of `weights` on the factored rows."""
        return float(
            np.linalg.norm(self.matrix @ np.append(weights, -1)) / math.sqrt(self.count)
        )


def factor_by_split(examples: DataFrame, features: str) -> dict[str, QRFactor]:
    """Compute the R factor of the dense `features` arrays and their labels for each non-empty `split`.

    Uses tall-and-skinny QR (TSQR): each task factors its own rows, then the stacked factors are
    factored again. Unlike the normal equations, this keeps full precision on collinear features.
    """
    n_tasks = get_aggregation_task_count(examples)
    rows = examples.select(
        "split",
        F.lit(1).cast("bigint").alias("count"),
        F.concat(features, F.array("label")),
    )
    schema = "split string, count bigint, row array<double>"
    factors = (
        rows.toDF("split", "count", "row")
        .coalesce(n_tasks)
        .mapInArrow(_emit_partial_factors, schema)
    )
    while n_tasks > FACTORS_PER_MERGE:
        n_tasks = math.ceil(n_tasks / FACTORS_PER_MERGE)
        factors = factors.repartition(n_tasks).mapInArrow(_emit_partial_factors, schema)
    return _factor_batches(factors.toArrow().to_batches())


def _factor_batches(batches: Iterable[pa.RecordBatch]) -> dict[str, QRFactor]:
    factors = {}
    for batch in batches:
        rows = to_matrix(batch["row"])
        counts = batch["count"].to_numpy()
        splits = batch["split"].dictionary_encode()
        for code, split in enumerate(splits.dictionary.to_pylist()):
            in_split = splits.indices.to_numpy() == code
            previous = factors.get(split, QRFactor(rows[:0], 0))
            stacked = np.vstack([previous.matrix, rows[in_split]])
            factors[split] = QRFactor(
                np.linalg.qr(stacked, mode="r"),
                previous.count + int(counts[in_split].sum()),
            )
    return factors


def _emit_partial_factors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, factor in _factor_batches(batches).items():
        n_rows = len(factor.matrix)
        counts = [factor.count] + [0] * (n_rows - 1)
        yield pa.record_batch(
            {"split": [split] * n_rows, "count": counts, "row": to_lists(factor.matrix)}
        )
