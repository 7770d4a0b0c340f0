"""Level-wise training of a random forest regressor, with one Spark job per level across all trees.

Work is partitioned by rows and by groups of trees. Each task builds per-node histograms holding the sums
of bootstrap weights and weighted labels in every bin. The histograms are then shuffled by tree and merged,
and each node is split at the bin edge with the largest reduction in squared error.

MLlib's trainer densifies each sparse row, which makes histograms very slow for rows with 2,000 features
and a few dozen non-zeros. This implementation scales with the number of stored entries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.models.binning import (
    ALL_ROWS_BIN,
    Bins,
    Block,
    build_binned_blocks,
    fit_bins,
)
from stargauge.models.examples import with_plain_features
from stargauge.operators.ranking import add_row_index
from stargauge.runtime.arrays import row_chunks, create_small_dataframe
from stargauge.runtime.scratch import cached
from stargauge.runtime.sizing import limit_arrow_batch_bytes, get_task_slots
from stargauge.settings import NUM_TREES, SEED, TREE_BINS, TREE_DEPTH

NODES_SCHEMA = (
    "tree_id bigint, node_id bigint, node_depth int, feature_index int, threshold double, "
    "left_id bigint, right_id bigint, leaf_value double, gain double"
)
SPLITS_SCHEMA = "tree bigint, place bigint, bin bigint, gain double, mean double, left double, right double"

# Per-task limits: maximum histogram cells, minimum rows to justify shuffling those cells, and maximum rows.
CELLS_PER_TASK = 1 << 23
MIN_ROWS_PER_TASK = 1 << 15
MAX_ROWS_PER_TASK = 1 << 22

# Lookup table from a random 16-bit value to a Poisson(1) bootstrap weight.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
BOOTSTRAP_WEIGHTS = np.searchsorted(
    POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# Maximum number of rows whose weights can be summed without overflowing a uint8.
GROUP_ROWS = 255 // int(BOOTSTRAP_WEIGHTS.max())

# Batch sizes for aggregating a block (in nodes) and for sampling weights, chosen to fit in the CPU caches.
NODES_AT_ONCE = 1 << 11
WEIGHTS_BATCH_SIZE = 1 << 14

# From this depth on, scatter-adding a row to its own node is faster than a vectorised add over all of a tree's nodes.
SCATTER_DEPTH = 5


class _ForestState:
    """A partially trained forest, as arrays indexed by tree and heap index. Node p has children 2p + 1 and 2p + 2."""

    def __init__(self, num_trees: int, max_depth: int):
        shape = num_trees, 2 ** (max_depth + 1) - 1
        self.split_bins = np.zeros(shape, np.int32)
        self.gains = np.zeros(shape)
        self.means = np.zeros(shape)
        self.exists = np.zeros(shape, bool)
        self.exists[:, 0] = True

    def add_level(self, splits: pa.Table) -> None:
        tree, node, split_bin, gain, mean, left_mean, right_mean = (
            column.to_numpy() for column in splits.columns
        )
        # Tasks evaluate every node position in the level, including those below a leaf, which must not be split.
        gain = gain * self.exists[tree, node]
        self.split_bins[tree, node], self.gains[tree, node], self.means[tree, node] = (
            split_bin,
            gain,
            mean,
        )
        for child, child_mean in (2 * node + 1, left_mean), (2 * node + 2, right_mean):
            self.exists[tree, child], self.means[tree, child] = gain > 0, child_mean


@dataclass(frozen=True)
class _LevelContext:
    """State that tasks need to split the nodes at `depth`."""

    depth: int
    split_bins: np.ndarray
    bins: Bins
    width: int
    seed: int

    def allowed_bins(self, tree: int) -> np.ndarray:
        """Return a (node, bin) mask that samples a third of the features for each of a tree's nodes at this depth."""
        mask = np.arange(self.width) < math.ceil(self.width / 3)
        rng = np.random.default_rng([self.seed, tree, self.depth])
        allowed = rng.permuted(np.tile(mask, (2**self.depth, 1)), axis=1).take(
            self.bins.features, axis=1
        )
        allowed[:, ALL_ROWS_BIN] = True
        return allowed


def fit_forest(
    train_df: DataFrame,
    width: int,
    num_trees: int = NUM_TREES,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a forest on (review_id, label, features) rows and return its node table, which is empty for empty input.

    The input is scanned three times, so it should be materialised or cached. A split's `gain` is proportional
    to its reduction in squared error. Bootstrap weights are derived from a hash of the review and the tree, so
    they are deterministic across task retries.
    """
    return fit_forest_depths(train_df, width, num_trees, [max_depth], max_bins, seed)[0]


def fit_forest_depths(
    train_df: DataFrame,
    width: int,
    num_trees: int,
    depths: Sequence[int],
    max_bins: int,
    seed: int,
) -> list[DataFrame]:
    """Return the `fit_forest` result for each depth from a single fit, since no level depends on deeper ones."""
    if min(depths) < 1:
        raise ValueError("A tree needs a depth of at least 1.")
    max_depth = max(depths)
    label_stats = (
        F.count("*"),
        F.min("label"),
        F.percentile_approx("label", 0.5),
        F.max("label"),
    )
    n_rows, low, median, high = train_df.agg(*label_stats).first()
    if not n_rows:
        return [create_small_dataframe(train_df.sparkSession, [], NODES_SCHEMA)] * len(
            depths
        )

    # Centre the ratings and scale them by a power of two so their sums are exact in float32.
    scale = 2.0 ** math.frexp(high - low)[1]
    scaled_label = ((F.col("label") - median) / scale).alias("label")
    rows = with_plain_features(
        train_df, F.xxhash64(F.lit(seed), "review_id").alias("row_seed"), scaled_label
    )
    bins = fit_bins(rows, n_rows, max_bins)
    trees = _ForestState(num_trees, max_depth)
    blocks = build_binned_blocks(rows, n_rows, bins)
    partitioned_blocks, n_replicas = _partition_blocks(blocks, n_rows, num_trees)
    with cached(partitioned_blocks), limit_arrow_batch_bytes(train_df.sparkSession):
        for depth in range(max_depth):
            passes = _plan_tree_passes(
                partitioned_blocks,
                n_replicas,
                num_trees,
                2 ** (depth + 1) * len(bins.listed),
            )
            trees.add_level(
                _find_splits(
                    passes, _LevelContext(depth, trees.split_bins, bins, width, seed)
                )
            )
    ratings = np.clip(median + scale * trees.means, low, high)
    return [
        train_df.sparkSession.createDataFrame(
            _build_node_table(trees, bins, ratings, depth)
        )
        for depth in depths
    ]


def _partition_blocks(
    blocks: DataFrame, n_rows: int, num_trees: int
) -> tuple[DataFrame, int]:
    """Partition the blocks into one shard per task and return them with the replication factor.

    Shards are replicated only if there are too few rows to use every core. Blocks are assigned round-robin, since
    the input partitions may be skewed. They are checkpointed, so shard assignment is stable after executor loss.
    """
    slots = get_task_slots(blocks.sparkSession)
    n_shards = max(
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), slots),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    n_replicas = min(num_trees, max(1, slots // n_shards))
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    indexed = add_row_index(blocks, "share")
    replicated = indexed.withColumn(
        "share", (F.col("share") % n_shards).cast("int")
    ).withColumn("copy", replica_id)
    return (
        replicated.repartitionById(
            n_shards * n_replicas, F.col("share") * n_replicas + F.col("copy")
        ),
        n_replicas,
    )


def _plan_tree_passes(
    blocks: DataFrame, n_replicas: int, num_trees: int, cells_per_tree: int
) -> list[DataFrame]:
    """Plan passes over the blocks, each with a different subset of `trees` sized to the per-task histogram limit."""
    n_passes = math.ceil(num_trees * cells_per_tree / CELLS_PER_TASK / n_replicas)
    stride = min(num_trees, max(1, n_passes) * n_replicas)
    starts = (F.col("copy") + offset for offset in range(0, stride, n_replicas))
    end = F.lit(num_trees - 1)
    return [
        blocks.filter(start < stride).withColumn(
            "trees", F.sequence(start, end, F.lit(stride))
        )
        for start in starts
    ]


def _find_splits(passes: list[DataFrame], level: _LevelContext) -> pa.Table:
    """Find the best splits, returning one `SPLITS_SCHEMA` row per tree and node position in the level."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms_by_group = {}
        accumulate = _add_block if level.depth < SCATTER_DEPTH else _scatter_block
        for batch in batches:
            for trees, block in zip(
                map(tuple, batch["trees"].to_pylist()), Block.all_in(batch)
            ):
                if trees not in histograms_by_group:
                    histograms_by_group[trees] = _empty_histograms(len(trees), level)
                accumulate(histograms_by_group[trees], block, np.array(trees), level)
        for trees, histograms in histograms_by_group.items():
            for tree, cells in zip(trees, histograms.transpose(2, 1, 3, 0)):
                allowed = level.allowed_bins(tree)[:, level.bins.listed]
                yield pa.record_batch(
                    {"tree": [tree], "cells": [cells[:, allowed].tobytes()]}
                )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 0
        for batch in batches:
            tree = batch["tree"][0].as_py()
            cells += sum(
                np.frombuffer(partial.as_buffer()) for partial in batch["cells"]
            )
        yield _find_best_splits(cells, tree, level)

    partials = reduce(
        DataFrame.union,
        (df.mapInArrow(build_histograms, "tree bigint, cells binary") for df in passes),
    )
    by_tree = partials.repartition(
        get_task_slots(partials.sparkSession), "tree"
    ).groupBy("tree")
    return by_tree.applyInArrow(select_splits, SPLITS_SCHEMA).toArrow()


def _empty_histograms(n_trees: int, level: _LevelContext) -> np.ndarray:
    """Allocate zeroed (listed bin, statistic, tree, node) histograms, laid out in this level's write order."""
    n_bins = len(level.bins.listed)
    n_nodes = 2**level.depth
    if level.depth < SCATTER_DEPTH:
        return np.zeros((n_bins, 2, n_trees, n_nodes))
    return np.zeros((n_trees, n_bins, n_nodes, 2)).transpose(1, 3, 0, 2)


def _scatter_block(
    histograms: np.ndarray, block: Block, trees: np.ndarray, level: _LevelContext
) -> None:
    """Like `_add_block`, but scatter-add at a cost independent of node count. One complex number packs both stats."""
    rows = block.rows.astype(np.intp)
    n_entries = np.diff(block.offsets)[level.bins.listed]
    bin_offsets = np.repeat(np.arange(len(n_entries)) * 2**level.depth, n_entries)
    assignments = _assign_rows_to_nodes(block, level.split_bins[trees], level)
    stats = 1 + 1j * block.labels.astype(float)
    by_tree = histograms.transpose(2, 0, 3, 1).reshape(len(trees), -1).view(complex)
    for cells, nodes, weights in zip(
        by_tree, assignments, _bootstrap_weights(block.row_seeds, trees).T
    ):
        nodes = nodes.astype(np.intp)
        values = stats * weights
        for chunk in row_chunks(len(rows), 1, WEIGHTS_BATCH_SIZE):
            np.add.at(
                cells,
                bin_offsets[chunk] + nodes.take(rows[chunk]),
                values.take(rows[chunk]),
            )


def _add_block(
    histograms: np.ndarray, block: Block, trees: np.ndarray, level: _LevelContext
) -> None:
    """Add a block's rows to the histograms, which are indexed by (listed bin, statistic, tree, node).

    Weights are pre-aggregated by bin and label as uint8. One small matrix multiplication per bin then
    updates every node of every tree.
    """
    n_nodes, (groups, offsets) = 2**level.depth, block.label_groups(GROUP_ROWS)
    stats = np.stack([np.ones(len(groups), np.float32), block.labels[groups[:, 0]]])
    starts = offsets[level.bins.listed].tolist()
    stops = offsets[level.bins.listed + 1].tolist()
    n_chunks = math.ceil(len(trees) * n_nodes / NODES_AT_ONCE)
    for chunk in row_chunks(len(trees), 1, math.ceil(len(trees) / n_chunks)):
        node_weights = _node_weights(block, trees[chunk], level)
        sums = np.zeros((len(histograms), 2, node_weights.shape[1]), np.float32)
        for cells, start, stop in zip(sums, starts, stops):
            if start < stop:
                group_weights = np.add.reduce(
                    node_weights.take(groups[start:stop].T, axis=0), dtype=np.uint8
                )
                np.matmul(
                    stats[:, start:stop], group_weights.astype(np.float32), out=cells
                )
        histograms[:, :, chunk] += sums.reshape(len(histograms), 2, -1, n_nodes)


def _node_weights(block: Block, trees: np.ndarray, level: _LevelContext) -> np.ndarray:
    """Return each row's bootstrap weight per tree and node, padded with a trailing row of zeros."""
    n_rows = len(block.labels)
    n_nodes = 2**level.depth
    nodes = _assign_rows_to_nodes(block, level.split_bins[trees], level)
    node_weights = np.zeros((n_rows + 1, len(trees) * n_nodes), np.uint8)
    for rows in row_chunks(n_rows, len(trees), WEIGHTS_BATCH_SIZE):
        weights = _bootstrap_weights(block.row_seeds[rows], trees).ravel()
        node_weights[rows].ravel()[
            np.arange(0, len(weights) * n_nodes, n_nodes) + nodes[:, rows].T.ravel()
        ] = weights
    return node_weights


def _assign_rows_to_nodes(
    block: Block, split_bins: np.ndarray, level: _LevelContext
) -> np.ndarray:
    """Return the node index for each tree and row, numbered left to right within the level."""
    used_bins, bin_indices = np.unique(split_bins, return_inverse=True)
    exceeds_threshold = np.array(
        [block.exceeds(level.bins, split_bin) for split_bin in used_bins]
    )
    nodes = np.zeros(
        (len(split_bins), len(block.labels)), np.min_scalar_type(2**level.depth)
    )
    for depth in range(level.depth):
        goes_right = np.zeros(nodes.shape, bool)
        for node in range(2**depth):
            goes_right |= (nodes == node) & exceeds_threshold[
                bin_indices[:, 2**depth - 1 + node]
            ]
        nodes = 2 * nodes + goes_right
    return nodes


def _bootstrap_weights(row_seeds: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Return the bootstrap sample count for each row and tree. The hash constants come from SplitMix64."""
    state = row_seeds[:, None] + trees.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        state ^= state >> shift
        state *= np.uint64(multiplier)
    return BOOTSTRAP_WEIGHTS.take((state >> 48).view(np.int64))


def _find_best_splits(
    cells: np.ndarray, tree: int, level: _LevelContext
) -> pa.RecordBatch:
    """Find each node's best allowed split. If none reduces the error, the gain is 0 and the node stays a leaf."""
    bins = level.bins
    nodes = np.arange(2**level.depth)
    node_indices, listed_indices = np.nonzero(level.allowed_bins(tree)[:, bins.listed])
    # With a leading zero, the sum over any range of bins is the difference of two prefix sums.
    histograms = np.zeros((2, len(nodes), len(bins) + 1))
    histograms[:, node_indices, bins.listed[listed_indices] + 1] = cells.reshape(2, -1)
    totals = histograms[..., [ALL_ROWS_BIN + 1]]
    prefix_sums = np.cumsum(histograms, axis=-1)

    # Only the side of a split that excludes 0 is fully stored. Derive the other by subtracting from the totals.
    is_right_listed = np.arange(len(bins)) >= bins.zero
    starts = np.where(is_right_listed, np.arange(len(bins)) + 1, bins.first)
    stops = np.where(is_right_listed, bins.last, np.arange(len(bins))) + 1
    side_stats = prefix_sums.take(stops, axis=-1) - prefix_sums.take(starts, axis=-1)
    (n_side, side_sum), (n_other, other_sum) = side_stats, totals - side_stats
    side_mean = side_sum / np.maximum(n_side, 1)
    other_mean = other_sum / np.maximum(n_other, 1)
    gains = n_side * n_other * (side_mean - other_mean) ** 2

    best = gains.argmax(axis=1)
    side_mean = side_mean[nodes, best]
    other_mean = other_mean[nodes, best]
    n_rows = np.maximum(totals[0, :, 0], 1)
    # Do not split if the means differ only by float32 rounding error.
    means_differ = ~np.isclose(side_mean, other_mean, rtol=1e-5, atol=0)
    return pa.record_batch(
        {
            "tree": np.full(len(nodes), tree),
            "place": len(nodes) - 1 + nodes,
            "bin": best,
            "gain": means_differ * gains[nodes, best] / n_rows,
            "mean": totals[1, :, 0] / n_rows,
            "left": np.where(is_right_listed[best], other_mean, side_mean),
            "right": np.where(is_right_listed[best], side_mean, other_mean),
        }
    )


def _build_node_table(
    trees: _ForestState, bins: Bins, ratings: np.ndarray, depth: int
) -> pa.Table:
    max_nodes = 2 ** (depth + 1) - 1
    tree, node = np.nonzero(trees.exists[:, :max_nodes])
    split_bin = trees.split_bins[tree, node]
    gain = trees.gains[tree, node]
    root_id = tree * max_nodes
    is_leaf = (gain == 0) | (node >= 2**depth - 1)
    return pa.table(
        {
            "tree_id": tree,
            "node_id": root_id + node,
            "node_depth": np.log2(node + 1).astype(np.int32),
            "feature_index": pa.array(bins.features[split_bin], mask=is_leaf),
            "threshold": pa.array(bins.edges[split_bin], mask=is_leaf),
            "left_id": pa.array(root_id + 2 * node + 1, mask=is_leaf),
            "right_id": pa.array(root_id + 2 * node + 2, mask=is_leaf),
            "leaf_value": pa.array(ratings[tree, node], mask=~is_leaf),
            "gain": pa.array(gain, mask=is_leaf),
        }
    )
