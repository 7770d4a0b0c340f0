"""Least squares on sparse features too wide for a moment matrix, using repeated passes over cached training rows."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from stargauge.models.examples import FeatureRows, with_plain_features
from stargauge.runtime.arrays import pack, packed_schema, unpack
from stargauge.runtime.scratch import broadcasted, cached
from stargauge.runtime.summation import AccumulateFn, Totals, sum_arrays
from stargauge.sources import files

# A block stores a batch of rows as four flat arrays, so each pass copies bytes instead of deserializing rows.
BLOCK_TYPES = {
    "labels": np.float64,
    "lengths": np.int32,
    "indices": np.int32,
    "values": np.float64,
}


@dataclass(frozen=True)
class WideProblem:
    """A least-squares problem restricted to `features`, the feature indices present in the training data.

    If a `journal` directory is set, each pass's result is checkpointed there, keyed by a hash of its input.
    Rerunning a solver on the same rows then loads the completed passes instead of recomputing them.
    """

    blocks: DataFrame
    features: np.ndarray
    places: Broadcast
    count: int
    label_square: float
    target: np.ndarray
    journal: str | None = None

    def multiply(self, vectors: np.ndarray) -> np.ndarray:
        """Compute X^T X v / n for a vector v, or for each row of a matrix, in a single pass."""
        index_map_bc = self.places
        shape = np.atleast_2d(vectors).shape
        with broadcasted(
            self.blocks.sparkSession, vectors.reshape(shape)
        ) as vectors_bc:

            def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
                for rows, _ in _unpack_blocks(batch):
                    rows = _remap_feature_indices(rows, index_map_bc.value)
                    for vector, total in zip(
                        vectors_bc.value, totals[0].reshape(shape)
                    ):
                        rows.add_to(total, rows.dot(vector))

            checkpoint_key = hashlib.sha256(vectors.tobytes()).hexdigest()
            product = _run_pass(
                self.blocks, accumulate, vectors.size, self.journal, checkpoint_key
            )
        return product.reshape(vectors.shape) / self.count

    def validate(
        self, examples: DataFrame, weights: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the row count of `examples` and the RMSE on them for each row of `weights`, in a single pass."""
        index_map_bc = self.places
        with broadcasted(
            examples.sparkSession, np.pad(weights, [(0, 0), (0, 1)])
        ) as weights_bc:

            def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
                rows = _remap_feature_indices(FeatureRows.of(batch), index_map_bc.value)
                labels = batch["label"].to_numpy()
                totals[0] += [
                    len(rows),
                    *(
                        np.sum((rows.dot(model) - labels) ** 2)
                        for model in weights_bc.value
                    ),
                ]

            sums = sum_arrays(
                with_plain_features(examples, "label"), accumulate, 1 + len(weights)
            )[0]
        return int(sums[0]), np.sqrt(sums[1:] / max(sums[0], 1))


@contextmanager
def wide_problem(
    train: DataFrame, width: int, journal: str | None = None
) -> Iterator[WideProblem]:
    """Yield a `WideProblem` over rows of (label, features), keeping them cached until the context exits."""

    def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
        label_products, feature_presence, counters = np.split(
            totals[0], [width, 2 * width]
        )
        for rows, labels in _unpack_blocks(batch):
            rows.add_to(label_products, labels)
            feature_presence[rows.indices] = 1
            counters += len(rows), labels @ labels

    with cached(
        with_plain_features(train, "label").mapInArrow(
            _pack_blocks, packed_schema(BLOCK_TYPES)
        )
    ) as blocks:
        summary = _run_pass(blocks, accumulate, 2 * width + 2, journal, "summary")
        label_products, feature_presence, (count, label_sum_squares) = np.split(
            summary, [width, 2 * width]
        )
        features = np.flatnonzero(feature_presence)
        # Features unseen in training all map to one trailing index, whose weight is 0.
        index_map = np.full(width, len(features), np.int32)
        index_map[features] = np.arange(len(features))
        n = max(count, 1)
        with broadcasted(train.sparkSession, index_map) as index_map_bc:
            yield WideProblem(
                blocks,
                features,
                index_map_bc,
                int(count),
                label_sum_squares / n,
                label_products[features] / n,
                journal,
            )


def _run_pass(
    blocks: DataFrame,
    accumulate: AccumulateFn,
    size: int,
    journal: str | None,
    key: str,
) -> np.ndarray:
    spark = blocks.sparkSession
    # A checkpoint truncated by an interrupted write fails the length check and is recomputed.
    if (
        journal
        and len(checkpoint := files.read_bytes(spark, f"{journal}/{key}")) == 8 * size
    ):
        return np.frombuffer(checkpoint)
    total = sum_arrays(blocks, accumulate, size)[0]
    if journal:
        files.write_bytes(spark, f"{journal}/{key}", total.tobytes())
    return total


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = FeatureRows.of(batch)
        labels = batch["label"].to_numpy()
        yield pack(
            BLOCK_TYPES,
            labels=labels,
            lengths=rows.lengths,
            indices=rows.indices,
            values=rows.values,
        )


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[tuple[FeatureRows, np.ndarray]]:
    for block in unpack(batch, BLOCK_TYPES):
        yield FeatureRows(block["lengths"], block["indices"], block["values"]), block[
            "labels"
        ]


def _remap_feature_indices(rows: FeatureRows, index_map: np.ndarray) -> FeatureRows:
    return replace(rows, indices=index_map[rows.indices].astype(np.intp))
