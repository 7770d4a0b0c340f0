"""Quantile binning of features, and packing of training rows into bin-indexed blocks for tree training."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal
from stargauge.models.examples import FeatureRows
from stargauge.runtime.arrays import (
    counts_to_offsets,
    pack,
    packed_schema,
    to_matrix,
    unpack,
)

ALL_ROWS_BIN = 0

BLOCK_ROWS = 10_000
BLOCK_TYPES = {
    "labels": np.float32,
    "row_seeds": np.uint64,
    "rows": np.uint16,
    "offsets": np.int64,
}


@dataclass(frozen=True)
class Bins:
    """The bins of all features, ordered by feature and then by upper edge. A feature's last edge is infinite.

    `ALL_ROWS_BIN` is a sentinel bin that belongs to no feature and contains every row, so its sums are the totals.
    """

    features: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.edges)

    def of(self, features: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        """Find each value's bin by vectorized binary search over its feature's edges. Each feature must have bins."""
        offsets = np.searchsorted(
            self.features, np.arange(self.features[0], self.features[-1] + 2)
        )
        feature_positions = features.astype(np.intp) - self.features[0]
        bin_ids = offsets.take(feature_positions)
        last_bins = (offsets[1:] - 1).take(feature_positions)
        for power in reversed(range(int(np.diff(offsets).max() - 1).bit_length())):
            bin_ids += (
                self.edges.take(np.minimum(bin_ids + (2**power - 1), last_bins))
                < values
            ) * 2**power
        return bin_ids

    @cached_property
    def first(self) -> np.ndarray:
        """For each bin, the first bin of its feature."""
        return self.of(self.features, -np.inf)

    @cached_property
    def last(self) -> np.ndarray:
        """For each bin, the last bin of its feature."""
        return self.of(self.features, np.inf)

    @cached_property
    def zero(self) -> np.ndarray:
        """For each bin, its feature's zero bin (the bin containing the value 0)."""
        return self.of(self.features, 0.0)

    @cached_property
    def listed(self) -> np.ndarray:
        """The bins whose rows are stored explicitly in a block. Zero bins are implicit to preserve sparsity."""
        return np.append(
            ALL_ROWS_BIN, np.flatnonzero(self.zero != np.arange(len(self)))
        )


@dataclass(frozen=True)
class Block:
    """A block of training rows indexed by bin. Bin b contains `rows[offsets[b]:offsets[b + 1]]`, sorted by label."""

    labels: np.ndarray
    row_seeds: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def all_in(cls, batch: pa.RecordBatch) -> Iterator["Block"]:
        """Unpack the blocks in a batch produced by `build_binned_blocks`."""
        return (cls(**arrays) for arrays in unpack(batch, BLOCK_TYPES))

    def rows_in(self, first_bin: int, last_bin: int) -> np.ndarray:
        """Return the row indices stored for an inclusive range of bins."""
        return self.rows[self.offsets[first_bin] : self.offsets[last_bin + 1]]

    def exceeds(self, bins: Bins, split_bin: int) -> np.ndarray:
        """Return a mask of the rows whose feature value exceeds the upper edge of `split_bin`."""
        is_above = np.full(len(self.labels), bins.zero[split_bin] > split_bin)
        is_above[self.rows_in(bins.first[split_bin], split_bin)] = False
        is_above[self.rows_in(split_bin + 1, bins.last[split_bin])] = True
        return is_above

    def label_groups(self, max_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Group the stored rows by bin and label, returning a matrix of groups and each bin's offset into it.

        Short groups are padded with the index one past the last row. Groups are smaller when labels repeat less.
        """
        labels = self.labels.take(self.rows)
        is_boundary = np.zeros(len(self.rows) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        size = min(max_size, int(math.sqrt(3 * lengths.mean())))
        group_offsets = counts_to_offsets(-(-lengths // size))
        groups = np.full(group_offsets[-1] * size, len(self.labels))
        is_row = np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([lengths, -lengths % size]).ravel(),
        )
        groups[is_row] = self.rows
        return (
            groups.reshape(-1, size),
            group_offsets[np.searchsorted(boundaries, self.offsets)],
        )


def fit_bins(df: DataFrame, n_rows: int, max_bins: int) -> Bins:
    """Compute up to `max_bins` equal-frequency bins for each feature present in the `features` struct column."""
    n_points = 4 * max_bins
    probs = array_literal((np.arange(n_points) + 0.5) / n_points)
    ranks = np.arange(1, max_bins) / max_bins * n_rows
    entries = df.select(
        "features.indices", F.posexplode("features.values").alias("position", "value")
    )
    stats = (
        entries.groupBy(
            F.coalesce(F.get("indices", "position"), "position").alias("feature")
        )
        .agg(
            F.count("*").alias("n_stored"),
            F.percentile_approx("value", probs, 8 * n_points).alias("points"),
        )
        .toArrow()
        .sort_by("feature")
    )
    features, edges = [-1], [np.inf]
    for feature, n_stored, quantiles in zip(
        stats["feature"].to_pylist(),
        stats["n_stored"].to_pylist(),
        to_matrix(stats["points"]),
    ):
        # Merge the implicit zeros of sparse vectors into the stored values' quantiles as a single weighted point.
        zero_index = np.searchsorted(quantiles, 0)
        weights = np.insert(
            np.full(n_points, n_stored / n_points), zero_index, n_rows - n_stored
        )
        splits = np.unique(
            np.insert(quantiles, zero_index, 0)[
                np.searchsorted(np.cumsum(weights), ranks)
            ]
        )
        features += [feature] * (len(splits) + 1)
        edges += [*splits, np.inf]
    return Bins(np.array(features, np.int32), np.array(edges))


def build_binned_blocks(df: DataFrame, n_rows: int, bins: Bins) -> DataFrame:
    """Pack (row_seed, label, features struct) rows into binned blocks, one block per output row."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                yield _to_block(batch.slice(start, BLOCK_ROWS).sort_by("label"), bins)

    # Training makes one call per block and bin, so coalesce partitions that are too small to fill a block.
    return df.coalesce(math.ceil(n_rows / BLOCK_ROWS)).mapInArrow(
        pack_blocks, packed_schema(BLOCK_TYPES)
    )


def _to_block(batch: pa.RecordBatch, bins: Bins) -> pa.RecordBatch:
    rows = FeatureRows.of(batch)
    row_indices = np.repeat(np.arange(len(rows)), rows.lengths)
    bin_ids = bins.of(rows.indices, rows.values)
    is_stored = bin_ids != bins.zero[bin_ids]
    row_indices = np.append(np.arange(len(rows)), row_indices[is_stored])
    bin_ids = np.append(np.full(len(rows), ALL_ROWS_BIN), bin_ids[is_stored])
    return pack(
        BLOCK_TYPES,
        labels=batch["label"].to_numpy(),
        row_seeds=batch["row_seed"].to_numpy(),
        rows=row_indices[
            np.argsort(bin_ids.astype(np.min_scalar_type(len(bins))), kind="stable")
        ],
        offsets=np.append(0, np.cumsum(np.bincount(bin_ids, minlength=len(bins)))),
    )
