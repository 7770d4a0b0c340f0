"""Blocked pairwise comparison of two vector tables in bounded-size tiles, for top-k similarity search."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal
from stargauge.runtime.sizing import get_task_slots

TILE_ROWS = 1 << 15
TILES_PER_TASK = 16

# Candidates are replicated for every query block, so a block must be large enough to amortise that cost.
MIN_QUERY_ROWS = 1 << 10

TileComparator = Callable[[pa.Table, pa.Table], pa.Table]


def compare_in_tiles(
    queries: DataFrame, candidates: DataFrame, compare: TileComparator, schema: str
) -> DataFrame:
    """Compare every query with every candidate in its `cell`, covering each pair in exactly one `compare` call.

    Both tables need the columns (cell, key, vector) and may have others; `cell` is a low-cardinality, zero-based id.
    Each side of a cell is hash-partitioned by key into blocks of at most roughly `TILE_ROWS` rows, regardless of
    cell skew. A tile pairs one block from each side; `compare` reduces it to its top matches using a matrix product.
    """
    slots = get_task_slots(queries.sparkSession)
    n_queries, n_candidates = _count_cell_rows(queries, candidates)
    query_block_size = min(
        max(math.ceil(n_queries.sum() / slots), MIN_QUERY_ROWS), TILE_ROWS
    )
    query_blocks = np.maximum(1, -(-n_queries // query_block_size))
    candidate_blocks = np.maximum(1, -(-n_candidates // TILE_ROWS))
    n_tiles = query_blocks * candidate_blocks
    n_tasks = int(max(min(slots, n_tiles.sum()), n_tiles.sum() // TILES_PER_TASK))
    height, width, first_tile = map(
        _lookup_by_cell, (query_blocks, candidate_blocks, np.cumsum(n_tiles) - n_tiles)
    )

    def group_by_tile(
        df: DataFrame, start: Column, count: Column, stride: Column
    ) -> GroupedData:
        tile_ids = F.sequence(start, start + (count - 1) * stride, stride)
        # Alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        columns = (F.col(name).alias(name) for name in df.columns if name != "cell")
        replicated = df.select(F.explode(tile_ids).alias("tile"), *columns)
        return replicated.repartitionById(n_tasks, "tile").groupBy("tile")

    def compare_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not candidate_block.num_rows:
            return pa.table({})
        return compare(query_block, candidate_block.sort_by("key"))

    query_groups = group_by_tile(
        queries, first_tile + F.pmod(F.hash("key"), height) * width, width, F.lit(1)
    )
    candidate_groups = group_by_tile(
        candidates, first_tile + F.pmod(F.hash("key"), width), height, width
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(compare_tile, schema)


def _count_cell_rows(queries: DataFrame, candidates: DataFrame) -> np.ndarray:
    tagged_cells = queries.select(F.lit(0).alias("side"), "cell").union(
        candidates.select(F.lit(1), "cell")
    )
    counts = tagged_cells.groupBy("side", "cell").count().toArrow()
    side, cell, count = (column.to_numpy() for column in counts.columns)
    cell_sizes = np.zeros((2, cell.max(initial=0) + 1), np.int64)
    cell_sizes[side, cell] = count
    return cell_sizes


def _lookup_by_cell(values: np.ndarray) -> Column:
    return array_literal(values.tolist(), "int")[F.col("cell")]
