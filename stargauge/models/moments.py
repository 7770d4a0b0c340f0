"""Single-pass second moments of low-dimensional features: the sufficient statistics for linear regression.

The moments are X^T X, X^T y, y^T y and the row count. They determine the gradient and loss for any
weights, so thousands of gradient descent iterations need no further pass over the data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stargauge.models.examples import FeatureRows, with_plain_features
from stargauge.runtime.arrays import row_chunks
from stargauge.runtime.summation import (
    AccumulateFn,
    Totals,
    merge_sums,
    compute_partial_sums,
    sum_arrays,
)

# Moments take 8 * width^2 bytes. Models with more features are fitted in multiple passes instead.
MAX_MOMENT_WIDTH = 4096

# Use dense matrix multiplication when the fraction of stored entries exceeds this threshold.
DENSITY_THRESHOLD = 0.1


@dataclass(frozen=True)
class Moments:
    """A least-squares problem represented by the moments of a dataset.

    `matrix` is the Gram matrix Z^T Z for Z = [X, y], plus an extra row and column with the row count at [-1, -1].
    """

    matrix: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray, width: int) -> "Moments":
        """Build the symmetric matrix from the upper triangle aggregated by the tasks."""
        upper = sums.reshape(width + 2, width + 2)
        matrix = upper + upper.T
        np.fill_diagonal(matrix, upper.diagonal())
        return cls(matrix)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.matrix + other.matrix)

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.matrix[-1, -1])

    @property
    def target(self) -> np.ndarray:
        """The right-hand side of the normal equations, X^T y / n."""
        return self.matrix[-2, :-2] / self.count

    def multiply(self, vectors: np.ndarray) -> np.ndarray:
        """Compute X^T X v / n for a vector v, or for each row of a matrix."""
        return vectors @ self.matrix[:-2, :-2] / self.count

    def rmse(self, weights: np.ndarray) -> np.ndarray:
        """Compute the root mean squared error for a weight vector, or for each row of a matrix."""
        mean_sq_label = self.matrix[-2, -2] / self.count
        mse = ((self.multiply(weights) - 2 * self.target) * weights).sum(
            axis=-1
        ) + mean_sq_label
        return np.sqrt(np.maximum(mse, 0))


def moments_size(width: int) -> int:
    """Return the length of the aggregation buffer for the moments of `width` features."""
    if width > MAX_MOMENT_WIDTH:
        raise ValueError(
            f"Moments are limited to {MAX_MOMENT_WIDTH} features; fit {width} with a WideProblem."
        )
    return (width + 2) ** 2


def moments_by_group(
    examples: DataFrame, group: Column, n_groups: int, width: int
) -> list[Moments]:
    """Compute the moments of (label, features) rows for each value of `group`, from 0 to `n_groups` - 1."""
    sums = sum_arrays(
        _with_group_column(examples, group),
        _make_accumulator(width),
        moments_size(width),
        n_groups,
    )
    return [Moments.from_sums(sums[group_id], width) for group_id in range(n_groups)]


def moment_sums(examples: DataFrame, group: Column, width: int) -> DataFrame:
    """Aggregate the moments by `group` into a DataFrame of sums that can be stored and updated incrementally."""
    return merge_sums(
        compute_partial_sums(
            _with_group_column(examples, group),
            _make_accumulator(width),
            moments_size(width),
        )
    )


def _with_group_column(examples: DataFrame, group: Column) -> DataFrame:
    return with_plain_features(examples, group.cast("bigint").alias("group"), "label")


def _make_accumulator(width: int) -> AccumulateFn:
    def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
        rows = FeatureRows.of(batch)
        labels = batch["label"].to_numpy()
        group_ids = batch["group"].to_numpy()
        for group_id in np.unique(group_ids).tolist():
            in_group = group_ids == group_id
            _add_moments(
                totals[group_id].reshape(width + 2, width + 2),
                rows.select(in_group),
                labels[in_group],
            )

    return accumulate


def _add_moments(upper: np.ndarray, rows: FeatureRows, labels: np.ndarray) -> None:
    width = len(upper) - 2
    upper[-1, -1] += len(rows)
    upper[-2, -2] += labels @ labels
    rows.add_to(upper[:, -2], labels)
    if len(rows.values) > DENSITY_THRESHOLD * width * len(rows):
        for chunk in row_chunks(len(rows), width):
            matrix = rows.dense(chunk, width)
            upper[:width, :width] += np.triu(matrix.T @ matrix)
    else:
        _add_sparse_products(upper, rows)


def _add_sparse_products(upper: np.ndarray, rows: FeatureRows) -> None:
    """Accumulate the outer products x x^T of sparse rows, batching rows with the same number of stored entries."""
    for nnz in np.unique(rows.lengths):
        offsets = rows.offsets[:-1][rows.lengths == nnz]
        triu_rows, triu_cols = np.triu_indices(nnz)
        for chunk in row_chunks(len(offsets), len(triu_rows)):
            entries = offsets[chunk, None] + np.arange(nnz)
            indices = rows.indices[entries].astype(np.intp)
            values = rows.values[entries]
            flat_indices = (indices * len(upper))[:, triu_rows] + indices[:, triu_cols]
            np.add.at(
                upper.ravel(),
                flat_indices.ravel(),
                (values[:, triu_rows] * values[:, triu_cols]).ravel(),
            )
