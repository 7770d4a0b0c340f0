"""A batch of feature vectors as flat NumPy arrays, for the arithmetic inside tasks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_plain_features(table: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns, and `features` as the plain struct that `FeatureRows.of` reads."""
    vector = F.unwrap_udt("features")
    # A dense vector has null indices, and long runs of null lists reach Python far more slowly than empty ones.
    indices = F.coalesce(vector["indices"], F.array().cast("array<int>")).alias(
        "indices"
    )
    return table.select(
        *columns, F.struct(indices, vector["values"].alias("values")).alias("features")
    )


@dataclass
class FeatureRows:
    """Sparse rows: row i owns the next `lengths[i]` entries of `indices` and `values`."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "FeatureRows":
        """Read a batch's `features`, which may be sparse or dense vectors."""
        indices = batch["features"].field("indices")
        values = batch["features"].field("values")
        lengths = values.value_lengths().to_numpy()
        positions = indices.flatten().to_numpy()
        if len(positions) < lengths.sum():
            is_listed = np.repeat(
                indices.value_lengths().fill_null(0).to_numpy() > 0, lengths
            )
            implied = np.arange(lengths.sum()) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            implied[is_listed] = positions
            positions = implied.astype(np.int32)
        return cls(lengths, positions, values.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def offsets(self) -> np.ndarray:
        """Where each row's entries start, followed by the number of entries."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    def select(self, is_kept: np.ndarray) -> "FeatureRows":
        """The rows picked by a boolean mask."""
        entries = np.repeat(is_kept, self.lengths)
        return FeatureRows(
            self.lengths[is_kept], self.indices[entries], self.values[entries]
        )

    def dense(self, rows: slice, width: int) -> np.ndarray:
        """A range of rows as a matrix."""
        lengths = self.lengths[rows]
        entries = slice(self.offsets[rows.start], self.offsets[rows.stop])
        matrix = np.zeros((len(lengths), width))
        matrix[np.repeat(np.arange(len(lengths)), lengths), self.indices[entries]] = (
            self.values[entries]
        )
        return matrix

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Each row's dot product with `weights`."""
        products = np.zeros(len(self))
        filled = self.lengths > 0
        products[filled] = np.add.reduceat(
            self.values * weights[self.indices], self.offsets[:-1][filled]
        )
        return products

    def add_to(self, total: np.ndarray, row_weights: np.ndarray) -> None:
        """Add the rows, each times its weight, to `total`."""
        np.add.at(
            total, self.indices, self.values * np.repeat(row_weights, self.lengths)
        )
