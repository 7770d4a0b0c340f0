"""Euclidean k-means over points (word, vector) and centres (centre_id, centre). `word` can be any unique key.

MLlib's estimator can neither warm-start from stored centres nor share a pass across several initialisations, so
Lloyd's algorithm is implemented here: tasks assign their points, and the partial sums are aggregated per centre.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.vectors import mean_array, squared_distance
from stargauge.operators.embeddings import get_vector_size
from stargauge.operators.tiles import compare_in_tiles
from stargauge.runtime.arrays import (
    counts_to_offsets,
    pack,
    packed_schema,
    row_chunks,
    to_lists,
    to_matrix,
    unpack,
)
from stargauge.runtime.scratch import broadcasted, cached, checkpoint_table
from stargauge.runtime.sizing import fits_broadcast
from stargauge.runtime.summation import Totals, sum_arrays
from stargauge.settings import KMEANS_ITERATIONS, KMEANS_STARTS, SEED

# Centre shifts below this are floating-point noise from summation order: no assignment has changed.
CONVERGENCE_TOLERANCE = 1e-12

# Points are cached as binary blocks, so each pass copies bytes instead of converting every element.
BLOCK_TYPES = {"points": np.float64}
MIN_MEAN_MEMBERS = 16


@dataclass(frozen=True)
class Clustering:
    """Result of a k-means run: final centres, within-cluster sum of squares and iteration count."""

    centres: DataFrame
    cost: float
    iterations: int


def fit_kmeans(
    points: DataFrame,
    k: int,
    starts: int = KMEANS_STARTS,
    max_iterations: int = KMEANS_ITERATIONS,
    seed: int = SEED,
) -> list[Clustering]:
    """Fit one clustering per start, initialised from `k` random distinct points, or all if there are fewer."""
    vectors = points.select("vector").distinct()
    random_key = F.xxhash64(F.lit(seed), "start", "vector")
    candidates = (
        vectors.withColumn("start", F.lit(start)).withColumn("lot", random_key)
        for start in range(starts)
    )
    centres = reduce(
        DataFrame.union, (df.orderBy("lot").limit(k) for df in candidates)
    ).select(
        "start",
        (F.row_number().over(Window.partitionBy("start").orderBy("lot")) - 1)
        .cast("bigint")
        .alias("centre_id"),
        F.col("vector").cast("array<double>").alias("centre"),
    )
    return _iterate(
        points, checkpoint_table(centres), starts, max_iterations, tie_decimals=None
    )


def best_clustering(clusterings: list[Clustering]) -> Clustering:
    """Return the clustering with the lowest cost."""
    return min(clusterings, key=lambda clustering: clustering.cost)


def refine_centres(
    points: DataFrame,
    centres: DataFrame,
    max_iterations: int = KMEANS_ITERATIONS,
    tie_decimals: int | None = None,
) -> Clustering:
    """Warm-start k-means from the given centres, preserving their ids. Empty clusters keep their centres."""
    return _iterate(
        points, centres.withColumn("start", F.lit(0)), 1, max_iterations, tie_decimals
    )[0]


def assign_to_centres(
    points: DataFrame, centres: DataFrame, tie_decimals: int | None = None
) -> DataFrame:
    """Return (word, centre_id, sq_distance) for each point's nearest centre.

    Ties are broken by lowest id. If `tie_decimals` is set, distances are compared at that many decimal places.
    """
    if not fits_broadcast(centres):
        return _assign_in_tiles(points, centres, tie_decimals)
    table = centres.toArrow().sort_by("centre_id")
    centres_bc = points.sparkSession.sparkContext.broadcast(
        (table["centre_id"].to_numpy(), to_matrix(table["centre"]))
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = centres_bc.value
        for batch in batches:
            if len(ids):
                nearest, distances = nearest_centres(
                    to_matrix(batch["vector"]), matrix, tie_decimals
                )
                yield pa.record_batch(
                    {
                        "word": batch["word"],
                        "centre_id": ids[nearest],
                        "sq_distance": distances,
                    }
                )

    return points.select("word", "vector").mapInArrow(
        assign_partition, _assignment_schema(points)
    )


def nearest_centres(
    points: np.ndarray, centres: np.ndarray, tie_decimals: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest centre, breaking ties by lowest index.

    A fast but inexact matrix product shortlists candidates, which are then re-ranked by exact distance.
    """
    nearest = np.empty(len(points), np.intp)
    distances = np.empty(len(points))
    half_sq_norms = np.vecdot(centres, centres) / 2
    tie_tolerance = 0 if tie_decimals is None else 10.0**-tie_decimals
    for chunk in row_chunks(len(points), len(centres)):
        block = points[chunk]
        scores = block @ centres.T
        scores -= half_sq_norms
        max_scores = scores.max(axis=1)
        tolerance = tie_tolerance + 1e-12 * (
            np.vecdot(block, block) + np.abs(max_scores)
        )
        rows, candidates = np.divmod(
            np.flatnonzero(scores >= (max_scores - tolerance)[:, None]), len(centres)
        )
        sq_distances = np.square(block[rows] - centres[candidates]).sum(axis=1)
        order = np.lexsort(
            (
                candidates,
                (
                    sq_distances
                    if tie_decimals is None
                    else sq_distances.round(tie_decimals)
                ),
                rows,
            )
        )
        best_indices = order[np.searchsorted(rows, np.arange(len(block)))]
        nearest[chunk], distances[chunk] = (
            candidates[best_indices],
            sq_distances[best_indices],
        )
    return nearest, distances


def nearest_centre_indices(
    points: np.ndarray, starts: list[np.ndarray], tie_decimals: int | None
) -> list[np.ndarray]:
    """Return the `nearest_centres` indices for each start's centres, without the distances.

    The float32 result is used where the margin over the second-best centre exceeds the worst-case rounding error.
    The few ambiguous points fall back to `nearest_centres`.
    """
    size = points.shape[1]
    norms = np.sqrt(np.vecdot(points, points))
    assignments = []
    min_margin = 1e-30 if tie_decimals is None else 10.0**-tie_decimals
    with np.errstate(over="ignore", invalid="ignore"):
        points_f32 = np.ones((len(points), size + 1), np.float32)
        points_f32[:, :size] = points
        for centres in starts:
            sq_norms = np.vecdot(centres, centres)
            centres_f32 = np.vstack([centres.T, -sq_norms / 2]).astype(np.float32)
            nearest, margins = np.empty(len(points), np.intp), np.empty(len(points))
            for chunk in row_chunks(len(points), len(centres)):
                nearest[chunk], margins[chunk] = _argmax_with_margin(
                    points_f32[chunk] @ centres_f32
                )
            error_bound = (
                (size + 4)
                * np.finfo(np.float32).eps
                * (norms * sq_norms.max() ** 0.5 + sq_norms.max())
            )
            if len(
                ambiguous := np.flatnonzero(
                    ~(np.isfinite(margins) & (margins > error_bound + min_margin))
                )
            ):
                nearest[ambiguous] = nearest_centres(
                    points[ambiguous], centres, tie_decimals
                )[0]
            assignments.append(nearest)
    return assignments


def _argmax_with_margin(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's argmax and its margin over the second-best score. Overwrites the maxima in `scores`."""
    rows = np.arange(len(scores))
    best = scores.argmax(axis=1)
    max_scores = scores[rows, best]
    scores[rows, best] = -np.inf
    return best, max_scores - scores[rows, scores.argmax(axis=1)]


def _assignment_schema(points: DataFrame) -> str:
    return (
        f"{points.select('word').schema.toDDL()}, centre_id bigint, sq_distance double"
    )


def _iterate(
    points: DataFrame,
    centres: DataFrame,
    starts: int,
    max_iterations: int,
    tie_decimals: int | None,
) -> list[Clustering]:
    if fits_broadcast(centres):
        with cached(
            points.select("vector").mapInArrow(_to_blocks, packed_schema(BLOCK_TYPES))
        ) as blocks:
            # Populate the cache eagerly; doing so in the first pass would need an extra Python worker per task.
            blocks.count()
            return _iterate_broadcast(
                blocks, centres, starts, max_iterations, tie_decimals
            )
    with cached(points):
        centres_by_start = (
            centres.filter(F.col("start") == start).drop("start")
            for start in range(starts)
        )
        return [
            _iterate_joined(points, initial, max_iterations, tie_decimals)
            for initial in centres_by_start
        ]


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = to_matrix(batch["vector"])
        for chunk in row_chunks(*matrix.shape):
            yield pack(BLOCK_TYPES, points=matrix[chunk])


def _unpack_matrices(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    return (block["points"].reshape(-1, size) for block in unpack(batch, BLOCK_TYPES))


def _iterate_broadcast(
    blocks: DataFrame,
    centres: DataFrame,
    starts: int,
    max_iterations: int,
    tie_decimals: int | None,
) -> list[Clustering]:
    """Run Lloyd's algorithm for all starts in shared passes. Every start must have the same number of centres."""
    table = centres.toArrow().sort_by(
        [("start", "ascending"), ("centre_id", "ascending")]
    )
    if not table.num_rows:
        return [Clustering(centres.drop("start"), 0.0, 0)] * starts
    ids = np.split(table["centre_id"].to_numpy(), starts)
    active = dict(enumerate(np.split(to_matrix(table["centre"]), starts)))
    final_centres = dict(active)
    iterations = [0] * starts
    for _ in range(max_iterations):
        for start, updated in _update_centres(blocks, active, tie_decimals).items():
            if np.abs(updated - active.pop(start)).max() > CONVERGENCE_TOLERANCE:
                active[start] = final_centres[start] = updated
                iterations[start] += 1
        if not active:
            break
    tables = (
        pa.table({"centre_id": ids[start], "centre": to_lists(final_centres[start])})
        for start in range(starts)
    )
    costs = _compute_costs(blocks, list(final_centres.values()), tie_decimals)
    return list(
        map(
            Clustering,
            map(blocks.sparkSession.createDataFrame, tables),
            costs,
            iterations,
        )
    )


def _update_centres(
    blocks: DataFrame, centres: dict[int, np.ndarray], tie_decimals: int | None
) -> dict[int, np.ndarray]:
    """Recompute each start's centres as the means of their assigned points, in a single pass."""
    k, size = next(iter(centres.values())).shape
    with broadcasted(blocks.sparkSession, list(centres.values())) as starts_bc:

        def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
            for matrix in _unpack_matrices(batch, size):
                for i, nearest in enumerate(
                    nearest_centre_indices(matrix, starts_bc.value, tie_decimals)
                ):
                    sums, counts = np.split(totals[i], [k * size])
                    _accumulate_cluster_sums(sums.reshape(k, size), matrix, nearest)
                    counts += np.bincount(nearest, minlength=k)

        totals = sum_arrays(blocks, accumulate, k * size + k, len(centres))
    updated = {}
    for i, (start, current) in enumerate(centres.items()):
        sums, counts = np.split(totals[i], [k * size])
        updated[start] = np.divide(
            sums.reshape(k, size),
            counts[:, None],
            out=current.copy(),
            where=counts[:, None] > 0,
        )
    return updated


def _accumulate_cluster_sums(
    sums: np.ndarray, points: np.ndarray, nearest: np.ndarray
) -> None:
    """Add each point to its cluster's sum, looping over clusters only if their size justifies the call overhead."""
    k, size = sums.shape
    if len(points) < MIN_MEAN_MEMBERS * k:
        np.add.at(
            sums.ravel(),
            (nearest[:, None] * size + np.arange(size)).ravel(),
            points.ravel(),
        )
        return
    order = np.argsort(nearest.astype(np.min_scalar_type(k)), kind="stable")
    for cluster_sum, (start, stop) in zip(
        sums, pairwise(counts_to_offsets(np.bincount(nearest)).tolist())
    ):
        cluster_sum += np.add.reduce(points.take(order[start:stop], axis=0))


def _compute_costs(
    blocks: DataFrame, starts: list[np.ndarray], tie_decimals: int | None
) -> list[float]:
    """Compute the within-cluster sum of squares for each start, in a single pass."""
    with broadcasted(blocks.sparkSession, starts) as starts_bc:

        def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
            for matrix in _unpack_matrices(batch, starts_bc.value[0].shape[1]):
                totals[0] += [
                    nearest_centres(matrix, centres, tie_decimals)[1].sum()
                    for centres in starts_bc.value
                ]

        return sum_arrays(blocks, accumulate, len(starts))[0].tolist()


def _iterate_joined(
    points: DataFrame, centres: DataFrame, max_iterations: int, tie_decimals: int | None
) -> Clustering:
    """Run Lloyd's algorithm with joins, keeping the centres distributed when they are too large to broadcast."""
    size = get_vector_size(points)
    for iteration in range(max_iterations + 1):
        assignments = checkpoint_table(_assign_in_tiles(points, centres, tie_decimals))
        if iteration == max_iterations:
            break
        means = (
            assignments.join(points, "word")
            .groupBy("centre_id")
            .agg(mean_array("vector", size).alias("mean"))
        )
        updated = checkpoint_table(centres.join(means, "centre_id", "left"))
        if updated.filter(
            squared_distance("mean", "centre") > CONVERGENCE_TOLERANCE**2
        ).isEmpty():
            break
        centres = updated.select(
            "centre_id", F.coalesce("mean", "centre").alias("centre")
        )
    return Clustering(
        centres,
        assignments.agg(F.zeroifnull(F.sum("sq_distance"))).first()[0],
        iteration,
    )


def _assign_in_tiles(
    points: DataFrame, centres: DataFrame, tie_decimals: int | None
) -> DataFrame:
    def assign_tile(block: pa.Table, candidates: pa.Table) -> pa.Table:
        nearest, distances = nearest_centres(
            to_matrix(block["vector"]), to_matrix(candidates["vector"]), tie_decimals
        )
        return pa.table(
            {
                "word": block["key"],
                "centre_id": candidates["key"].take(nearest),
                "sq_distance": distances,
            }
        )

    cell = F.lit(0).alias("cell")
    per_tile = compare_in_tiles(
        points.select(cell, F.col("word").alias("key"), "vector"),
        centres.select(
            cell, F.col("centre_id").alias("key"), F.col("centre").alias("vector")
        ),
        assign_tile,
        _assignment_schema(points),
    )
    distance = (
        F.col("sq_distance")
        if tie_decimals is None
        else F.bround("sq_distance", tie_decimals)
    )
    nearest = F.min(
        F.struct(distance.alias("order"), "centre_id", "sq_distance")
    ).alias("nearest")
    return (
        per_tile.groupBy("word")
        .agg(nearest)
        .select("word", "nearest.centre_id", "nearest.sq_distance")
    )
