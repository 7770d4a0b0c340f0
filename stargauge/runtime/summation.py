"""Distributed summation of model-sized arrays, such as gradients, moments and centroids.

Each task accumulates its rows into one array per group and emits the arrays as sparse blocks.
A shuffle on the block index then distributes the final aggregation across the cluster.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stargauge.runtime.arrays import row_chunks
from stargauge.runtime.sizing import (
    get_broadcast_limit,
    limit_arrow_batch_bytes,
    get_aggregation_task_count,
)

SUMS_SCHEMA = "group bigint, block int, positions binary, values binary"
BLOCK_SIZE = 1 << 13
BLOCKS_PER_BATCH = 32
ENTRY_BYTES = 10
TASKS_PER_SLOT = 2

Totals = defaultdict[int, np.ndarray]
AccumulateFn = Callable[[pa.RecordBatch, Totals], None]


def sum_arrays(
    df: DataFrame, accumulate: AccumulateFn, size: int, groups: int = 1
) -> Totals:
    """Run `accumulate(batch, totals)` over a DataFrame and return the total for each group.

    `totals[group]` starts as `size` zeros, and `groups` is an upper bound on the number of groups. The
    shuffle is skipped only when all partial sums combined are guaranteed to be small enough to collect.
    """
    sums_df = compute_partial_sums(df, accumulate, size)
    if get_aggregation_task_count(
        df, TASKS_PER_SLOT
    ) * groups * size * ENTRY_BYTES > get_broadcast_limit(df.sparkSession):
        sums_df = merge_sums(sums_df)
    with limit_arrow_batch_bytes(df.sparkSession):
        return decode_sums(sums_df.toArrow().to_pylist(), size)


def compute_partial_sums(
    df: DataFrame, accumulate: AccumulateFn, size: int
) -> DataFrame:
    """Return per-task sums as `SUMS_SCHEMA` rows. Input is coalesced because each task's output is model-sized."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(size))
        for batch in batches:
            accumulate(batch, totals)
        for group, total in totals.items():
            for chunk in row_chunks(size, 1, BLOCKS_PER_BATCH * BLOCK_SIZE):
                yield _encode_sums(group, total[chunk], chunk.start // BLOCK_SIZE)

    return df.coalesce(get_aggregation_task_count(df, TASKS_PER_SLOT)).mapInArrow(
        sum_partition, SUMS_SCHEMA
    )


def merge_sums(sums_df: DataFrame) -> DataFrame:
    """Merge partial sums into one `SUMS_SCHEMA` row per group and block."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_totals = defaultdict(lambda: np.zeros(BLOCK_SIZE))
        for batch in batches:
            for row in batch.to_pylist():
                _add_block(block_totals[row["group"], row["block"]], row)
        for (group, block_index), total in block_totals.items():
            yield _encode_sums(group, total, block_index)

    return sums_df.repartition("group", "block").mapInArrow(
        merge_partition, SUMS_SCHEMA
    )


def decode_sums(rows: Iterable[dict], size: int) -> Totals:
    """Sum `SUMS_SCHEMA` rows into one dense array per group."""
    totals = defaultdict(lambda: np.zeros(size))
    for row in rows:
        _add_block(totals[row["group"]][row["block"] * BLOCK_SIZE :], row)
    return totals


def _add_block(total: np.ndarray, row: dict) -> None:
    total[np.frombuffer(row["positions"], np.uint16)] += np.frombuffer(row["values"])


def _encode_sums(group: int, total: np.ndarray, first_block: int = 0) -> pa.RecordBatch:
    blocks = np.split(total, range(BLOCK_SIZE, len(total), BLOCK_SIZE))
    nonzero_positions = [np.flatnonzero(block != 0) for block in blocks]
    return pa.record_batch(
        {
            "group": np.full(len(blocks), group, np.int64),
            "block": np.arange(first_block, first_block + len(blocks), dtype=np.int32),
            "positions": [
                positions.astype(np.uint16).tobytes() for positions in nonzero_positions
            ],
            "values": [
                block[positions].tobytes()
                for block, positions in zip(blocks, nonzero_positions)
            ],
        }
    )
