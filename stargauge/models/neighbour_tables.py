"""Top-k nearest neighbours of every word by cosine similarity. Words with an all-zero vector are excluded.

An inverted file (IVF) index partitions the unit vectors into about sqrt(n) k-means cells, and each word is compared
only with the words in the cells it probes. Exact search probes every cell that could contain a neighbour, while
approximate search probes only the nearest few. Cells are stored in tile-sized groups. Each task keeps a block of query
words and their top-k matches in memory while streaming over the cell groups, so the number of times a vector is
shuffled does not depend on how many cells it probes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal, rounded_sort_key
from stargauge.models.kmeans import fit_kmeans
from stargauge.operators import tiles
from stargauge.operators.ranking import get_top_k_per_group
from stargauge.runtime.arrays import (
    counts_to_offsets,
    row_chunks,
    to_lists,
    to_matrix,
    to_ragged_lists,
)
from stargauge.runtime.scratch import checkpoint_table
from stargauge.runtime.sizing import get_task_slots
from stargauge.settings import NEIGHBOURS, SEED, TIE_DECIMALS

CELL_ITERATIONS = 4
# Stop adding cells to a group once it reaches this fraction of a tile's rows.
PACK_FILL_RATIO = 0.8
# Number of words sampled to calibrate how many cells the approximate search probes.
CALIBRATION_WORDS = 400
# Approximate maximum number of query words whose top-k matches one task keeps in memory.
PROBE_ROWS = 1 << 14

MATCHES_SCHEMA = "word string, neighbour string, similarity double"

# Tolerance for pruning bounds. Exceeds both floating-point error and the rounding step used for ties.
MARGIN = 1e-6
NO_SIMILARITY_THRESHOLD = -2.0

# Maps (unit vectors, centroids, similarity thresholds) to a boolean mask of the cells each word probes.
CellSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class IvfIndex:
    """Words with their assigned cell (`home`), plus each cell's centroid, size and maximum centroid-to-word angle."""

    residents: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    @property
    def packs(self) -> np.ndarray:
        """The group ID of each cell."""
        buckets = counts_to_offsets(self.sizes)[:-1] // (
            PACK_FILL_RATIO * tiles.TILE_ROWS
        )
        return np.unique(buckets, return_inverse=True)[1].astype(np.int32)


def find_exact_neighbours(word_vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return (word, rank, neighbour, similarity) for the exact `k` nearest neighbours of every word.

    The `k`-th best similarity within a word's own cell is used as a lower bound. Cells whose centroid and radius
    show that they cannot reach this bound are pruned.
    """
    words = _drop_zero_vectors(word_vectors)
    if (n_words := words.count()) <= tiles.TILE_ROWS:
        return _brute_force_search(words, words, k)
    index = build_ivf_index(words, n_words, SEED)
    return _search_cell_groups(select_exact_probes(index, k), index, k)


def find_approximate_neighbours(
    word_vectors: DataFrame, k: int = NEIGHBOURS, recall: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Approximate `find_exact_neighbours` at roughly the target `recall` by probing only each word's nearest cells."""
    words = _drop_zero_vectors(word_vectors)
    if (n_words := words.count()) <= CALIBRATION_WORDS:
        return _brute_force_search(words, words, k)
    index = build_ivf_index(words, n_words, seed)
    return _search_cell_groups(
        select_approximate_probes(index, k, recall, seed), index, k
    )


def build_ivf_index(words: DataFrame, n_words: int, seed: int) -> IvfIndex:
    """Cluster words into sqrt(n) cells. Only the centroids, sizes and radii are collected to the driver."""
    normalized = words.mapInArrow(
        _normalize_batches, "word string, vector array<double>"
    )
    [clustering] = fit_kmeans(
        normalized,
        math.isqrt(n_words),
        starts=1,
        max_iterations=CELL_ITERATIONS,
        seed=seed,
    )
    centroids = to_matrix(clustering.centres.toArrow()["centre"])
    centroids_bc = words.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunk_batches(batches, len(centroids_bc.value)):
            unit_vectors = _normalize_rows(batch["vector"])
            cell_ids = (
                _centroid_distance_scores(unit_vectors, centroids_bc.value)
                .argmin(axis=1)
                .astype(np.int32)
            )
            angles = _centroid_angles(unit_vectors, centroids_bc.value)[
                np.arange(len(cell_ids)), cell_ids
            ]
            yield batch.append_column("home", pa.array(cell_ids)).append_column(
                "angle", pa.array(angles)
            )

    assignments = checkpoint_table(
        words.mapInArrow(
            assign_cells, f"{words.schema.toDDL()}, home int, angle double"
        )
    )
    stats = (
        assignments.groupBy("home")
        .agg(F.count("*").alias("size"), F.max("angle").alias("radius"))
        .toArrow()
    )
    sizes, radii = (
        np.bincount(stats["home"], stats[name], len(centroids))
        for name in ("size", "radius")
    )
    return IvfIndex(assignments.drop("angle"), centroids, sizes.astype(np.int64), radii)


def select_exact_probes(index: IvfIndex, k: int) -> DataFrame:
    """Select the cells (`homes`) each word must probe to find all of its `k` nearest neighbours."""
    own_cell_queries = _assign_cell_groups(index).withColumns(
        {"homes": F.array("home"), "floor": F.lit(NO_SIMILARITY_THRESHOLD)}
    )
    thresholds_df = (
        _search_probed_cells(own_cell_queries, _assign_cell_groups(index), k)
        .filter(F.col("rank") == k)
        .selectExpr("word", "similarity AS floor")
    )
    radii = index.radii

    def can_reach_threshold(
        unit_vectors: np.ndarray, centroids: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        return (
            np.cos(np.maximum(_centroid_angles(unit_vectors, centroids) - radii, 0))
            >= thresholds[:, None] - MARGIN
        )

    return _assign_probes(
        index.residents.join(thresholds_df, "word", "left").fillna(
            NO_SIMILARITY_THRESHOLD, "floor"
        ),
        index,
        can_reach_threshold,
    )


def select_approximate_probes(
    index: IvfIndex, k: int, recall: float, seed: int
) -> DataFrame:
    """Select each word's nearest cells (`homes`), calibrating the probe count to reach `recall` on a sample."""
    sample_df = checkpoint_table(
        index.residents.orderBy(F.xxhash64(F.lit(seed), "word")).limit(
            CALIBRATION_WORDS
        )
    )
    ground_truth = _brute_force_search(sample_df, index.residents, k)
    assignments = index.residents.select(F.col("word").alias("neighbour"), "home")
    true_cells = (
        assignments.join(F.broadcast(ground_truth), "neighbour")
        .select("word", "home")
        .toArrow()
    )
    sample = sample_df.toArrow()
    cell_ranks = (
        _centroid_distance_scores(_normalize_rows(sample["vector"]), index.centres)
        .argsort(axis=1)
        .argsort(axis=1)
    )
    true_ranks = cell_ranks[
        pc.index_in(true_cells["word"], sample["word"]).to_numpy(),
        true_cells["home"].to_numpy(),
    ]
    max_rank = int(np.quantile(true_ranks, recall, method="higher"))

    def select_nearest_cells(
        unit_vectors: np.ndarray, centroids: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        distance_scores = _centroid_distance_scores(unit_vectors, centroids)
        return (
            distance_scores
            <= np.partition(distance_scores, max_rank, axis=1)[:, [max_rank]]
        )

    return _assign_probes(
        index.residents.withColumn("floor", F.lit(NO_SIMILARITY_THRESHOLD)),
        index,
        select_nearest_cells,
    )


def _drop_zero_vectors(word_vectors: DataFrame) -> DataFrame:
    return word_vectors.select("word", "vector").filter(
        F.exists("vector", lambda element: element != 0)
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "word": batch["word"],
                "vector": to_lists(_normalize_rows(batch["vector"])),
            }
        )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in row_chunks(batch.num_rows, n_cells)
    )


def _centroid_distance_scores(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.vecdot(centroids, centroids) / 2 - unit_vectors @ centroids.T


def _centroid_angles(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all vector-to-centroid angles. A zero centroid always gives a right angle, so its cell is never pruned."""
    norms = np.linalg.norm(centroids, axis=1)
    return np.arccos(
        np.clip(unit_vectors @ centroids.T / np.where(norms > 0, norms, 1), -1, 1)
    )


def _assign_cell_groups(index: IvfIndex) -> DataFrame:
    return index.residents.withColumn(
        "cell", array_literal(index.packs.tolist(), "int")[F.col("home")]
    )


def _assign_probes(
    words: DataFrame, index: IvfIndex, select_cells: CellSelector
) -> DataFrame:
    centroids_bc = words.sparkSession.sparkContext.broadcast(index.centres)

    def add_probed_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunk_batches(batches, len(centroids_bc.value)):
            probe_mask = select_cells(
                _normalize_rows(batch["vector"]),
                centroids_bc.value,
                batch["floor"].to_numpy(),
            )
            probed_cells = to_ragged_lists(
                probe_mask.sum(axis=1), np.nonzero(probe_mask)[1].astype(np.int32)
            )
            yield batch.append_column("homes", probed_cells)

    words = words.select("word", "vector", "floor")
    return words.mapInArrow(
        add_probed_cells, f"{words.schema.toDDL()}, homes array<int>"
    )


def _brute_force_search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    single_cell_queries = queries.withColumns(
        {
            "cell": F.lit(0),
            "homes": F.array(F.lit(0)),
            "floor": F.lit(NO_SIMILARITY_THRESHOLD),
        }
    )
    return _search_probed_cells(
        single_cell_queries,
        candidates.withColumns({"cell": F.lit(0), "home": F.lit(0)}),
        k,
    )


def _search_probed_cells(
    queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Return the `k` nearest candidates within the cells that each query word probes."""
    matches = tiles.compare_in_tiles(
        queries_df.select(
            "cell", F.col("word").alias("key"), "vector", "homes", "floor"
        ),
        candidates_df.select("cell", F.col("word").alias("key"), "vector", "home"),
        # Request k + 1 matches because a word may match itself.
        lambda queries, candidates: _find_top_k_matches(queries, candidates, k + 1),
        MATCHES_SCHEMA,
    )
    return _rank_matches(matches, k)


def _search_cell_groups(queries_df: DataFrame, index: IvfIndex, k: int) -> DataFrame:
    """Like `_search_probed_cells`, but for queries that probe many cell groups.

    Uses a block nested-loop join, which rereads the candidates instead of replicating the queries.
    """
    n_words = int(index.sizes.sum())
    slots = get_task_slots(queries_df.sparkSession)
    n_blocks = max(
        min(slots, math.ceil(n_words / tiles.MIN_QUERY_ROWS)),
        math.ceil(n_words / PROBE_ROWS),
    )
    query_blocks = _checkpoint_word_blocks(
        queries_df, F.pmod(F.hash("word"), F.lit(n_blocks)), n_blocks
    ).toDF("block", "queries")

    # Split groups that contain an oversized cell into tile-sized partitions.
    n_partitions = np.maximum(
        1, np.ceil(np.bincount(index.packs, index.sizes) / tiles.TILE_ROWS)
    ).astype(np.int64)
    partition_ranges = (
        counts_to_offsets(n_partitions)[index.packs],
        n_partitions[index.packs],
    )
    offset, count = (
        array_literal(values.tolist(), "int")[F.col("home")]
        for values in partition_ranges
    )
    candidate_blocks = _checkpoint_word_blocks(
        index.residents, offset + F.pmod(F.hash("word"), count), int(n_partitions.sum())
    )

    def accumulate_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {}
        for batch in batches:
            for block_id, queries, candidates in zip(
                batch["block"].to_pylist(), batch["queries"], batch["members"]
            ):
                if block_id not in buffers:
                    buffers[block_id] = _TopKBuffer(
                        pa.Table.from_struct_array(queries.values), k
                    )
                buffers[block_id].meet(pa.Table.from_struct_array(candidates.values))
        for buffer in buffers.values():
            yield from buffer.cut().to_batches()

    block_pairs = (
        candidate_blocks.select("members")
        .coalesce(1)
        .crossJoin(query_blocks.hint("shuffle_replicate_nl"))
    )
    return _rank_matches(block_pairs.mapInArrow(accumulate_top_k, MATCHES_SCHEMA), k)


class _TopKBuffer:
    """Running top-k matches for a query block. Each pruning pass raises the similarity thresholds for new matches."""

    def __init__(self, queries: pa.Table, k: int):
        self.queries, self.k, self.found = queries, k, []

    def meet(self, candidates: pa.Table) -> None:
        if sum(map(len, self.found)) > 1.5 * self.k * len(self.queries):
            self.found = [self.cut()]
        self.found.append(
            _find_top_k_matches(self.queries, candidates.sort_by("key"), self.k + 1)
        )

    def cut(self) -> pa.Table:
        matches = pa.concat_tables(self.found).combine_chunks()
        rows = pc.index_in(matches["word"], self.queries["key"]).to_numpy()
        similarities = matches["similarity"].to_numpy()
        sort_keys = {
            "row": rows,
            "gap": 0.0 - np.rint(similarities * 10.0**TIE_DECIMALS),
            "neighbour": matches["neighbour"],
        }
        order = pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        ).to_numpy()
        ranks = np.arange(len(rows)) - counts_to_offsets(np.bincount(rows))[rows[order]]
        thresholds = self.queries["floor"].to_numpy().copy()
        kth_indices = order[ranks == self.k - 1]
        thresholds[rows[kth_indices]] = similarities[kth_indices]
        self.queries = self.queries.drop_columns("floor").append_column(
            "floor", pa.array(thresholds)
        )
        return matches.take(order[ranks < self.k])


def _checkpoint_word_blocks(
    words: DataFrame, block_id: Column, n_blocks: int
) -> DataFrame:
    """Aggregate each block of words into one (bundle, members) row, checkpointed in its own partition."""
    member = F.struct(F.col("word").alias("key"), *words.drop("word").columns).alias(
        "member"
    )
    partitioned = words.select(block_id.alias("bundle"), member).repartitionById(
        n_blocks, "bundle"
    )
    return checkpoint_table(
        partitioned.groupBy("bundle").agg(F.collect_list("member").alias("members"))
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = get_top_k_per_group(
        matches, "word", rounded_sort_key("similarity"), "neighbour", k
    )
    return ranked.select("word", "rank", "neighbour", "similarity")


def _find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_vectors = _normalize_rows(queries["vector"])
    candidate_vectors = _normalize_rows(candidates["vector"])
    probed_cells = pc.list_flatten(queries["homes"]).to_numpy()
    candidate_cells = candidates["home"].to_numpy()
    in_range = np.flatnonzero(
        (probed_cells >= candidate_cells.min())
        & (probed_cells <= candidate_cells.max())
    )
    query_indices = pc.list_parent_indices(queries["homes"]).to_numpy()[in_range]
    probed_cells = probed_cells[in_range]
    cell_order = np.argsort(probed_cells, kind="stable")
    thresholds = queries["floor"].to_numpy() - MARGIN
    offsets = counts_to_offsets(
        np.bincount(probed_cells, minlength=candidate_cells.max() + 1)
    )

    # A score is the scaled, rounded cosine minus a fraction encoding the candidate's index, so the lower index wins ties.
    tie_break_step = 0.5 ** len(candidate_vectors).bit_length()
    scores = np.full((len(query_vectors), k), -np.inf)
    min_scores = (thresholds - MARGIN) * 10.0**TIE_DECIMALS
    for cell_id in np.unique(candidate_cells):
        candidate_indices = np.flatnonzero(candidate_cells == cell_id)
        cell_queries = query_indices[
            cell_order[offsets[cell_id] : offsets[cell_id + 1]]
        ]
        scaled_candidates = candidate_vectors[candidate_indices].T * 10.0**TIE_DECIMALS
        for chunk in row_chunks(len(cell_queries), len(candidate_indices)):
            cosines = query_vectors[cell_queries[chunk]] @ scaled_candidates
            eligible = np.flatnonzero(
                cosines.max(axis=1) >= min_scores[cell_queries[chunk]]
            )
            rows = cell_queries[chunk][eligible]
            merged_scores = np.hstack(
                [
                    scores[rows],
                    np.rint(cosines[eligible]) - candidate_indices * tie_break_step,
                ]
            )
            merged_scores.partition(-k, axis=1)
            scores[rows] = merged_scores[:, -k:]

    rows, cols = np.nonzero(scores >= min_scores[:, None])
    match_indices = (-scores[rows, cols] % 1 / tie_break_step).astype(np.intp)
    # Recompute element-wise: unlike the matrix product, this gives identical results for (a, b) and (b, a).
    similarities = np.empty(len(rows))
    for chunk in row_chunks(len(rows), query_vectors.shape[1]):
        similarities[chunk] = (
            query_vectors[rows[chunk]] * candidate_vectors[match_indices[chunk]]
        ).sum(axis=1)
    words = queries["key"].take(rows)
    neighbours = candidates["key"].take(match_indices)
    is_valid_match = pc.and_(
        pc.not_equal(words, neighbours), similarities >= thresholds[rows]
    )
    return pa.table(
        {"word": words, "neighbour": neighbours, "similarity": similarities}
    ).filter(is_valid_match)
