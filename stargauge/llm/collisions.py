"""Query-aware LSH with collision counting on one segment of vectors (Gan et al., 2012; Huang et al., 2015).

Vectors are projected onto random directions, and each projection is sorted. A vector collides with a query in a
projection if it falls in a window centred on the query's projected value. Widening the windows (virtual rehashing)
avoids rebuilding the tables for a larger radius. Exact distances are computed only for vectors with enough collisions.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from stargauge.runtime.arrays import row_chunks

# Half-width of the window around a query, as a multiple of the search radius.
WINDOW_HALF_WIDTH = 1.5
# Probability that a vector exactly at the radius misses the collision threshold, assuming independent projections.
# The actual rate is much lower: directions are orthogonal, and most neighbours are well inside the final radius.
FALSE_NEGATIVE_RATE = 0.2
MIN_GROWTH, MAX_GROWTH = 1.1, 32.0
# Number of steps per sorted projection. Windows are rounded outwards to step boundaries.
STEPS_PER_PROJECTION = 128
QUERY_BATCH_SIZE = 128
WORD_BITS = 64


class QueryBatch:
    """A batch of queries, with the `ids` and `distances` of the `k` nearest neighbours found so far for each.

    Unfilled slots have an infinite distance.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge candidates into each query's top-k results, deduplicating by id and excluding self-matches."""
        kth_distances = self.distances[query_idx, -1]
        is_nearer = (distances < kth_distances) | (
            (distances == kth_distances) & (ids < self.ids[query_idx, -1])
        )
        is_accepted = is_nearer & (ids != self.query_ids[query_idx])
        updated_idx = np.unique(query_idx[is_accepted])
        rows, ranks = np.nonzero(np.isfinite(self.distances[updated_idx]))
        query_idx = np.append(query_idx[is_accepted], updated_idx[rows])
        ids = np.append(ids[is_accepted], self.ids[updated_idx[rows], ranks])
        distances = np.append(
            distances[is_accepted], self.distances[updated_idx[rows], ranks]
        )

        id_order = np.lexsort((distances, ids, query_idx))
        distinct = id_order[
            (np.diff(query_idx[id_order], prepend=-1) != 0)
            | (np.diff(ids[id_order], prepend=0) != 0)
        ]
        order = distinct[np.lexsort((distances[distinct], query_idx[distinct]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.ids[query_idx[top_k], ranks], self.distances[query_idx[top_k], ranks] = (
            ids[top_k],
            distances[top_k],
        )


class CollisionIndex:
    """Index of sorted projections for a segment's vectors. `n_verified` counts exact distance computations."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.lines = directions
        self.n_verified = 0
        self.threshold = collision_threshold(len(directions))
        projected = directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.step_rows = math.ceil(len(ids) / STEPS_PER_PROJECTION)
        self.before_step = _prefix_bitsets(order, self.step_rows)

    def search(self, batch: QueryBatch) -> None:
        """Expand each query's search radius until it contains `k` neighbours from this or earlier segments.

        A query that already has `k` neighbours starts at the k-th distance, so it needs only one counting pass.
        """
        for rows in row_chunks(len(batch.queries), 1, QUERY_BATCH_SIZE):
            self._search_together(batch, np.arange(rows.start, rows.stop))

    def count_collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector (column) falls within the window of each query (row)."""
        half_widths = WINDOW_HALF_WIDTH * radii
        windows = (
            self._window(i, centre - half_widths, centre + half_widths)
            for i, centre in enumerate(centres.T)
        )
        counts = np.zeros(
            (len(centres), len(self.ids)), np.min_scalar_type(len(self.lines))
        )
        for bit_plane in reversed(_add_bitsets(windows)):
            counts += counts
            counts += np.unpackbits(
                bit_plane.view(np.uint8), axis=1, count=len(self.ids), bitorder="little"
            )
        return counts

    def _search_together(self, batch: QueryBatch, query_idx: np.ndarray) -> None:
        centres = batch.queries[query_idx] @ self.lines.T
        kth_distances = batch.distances[query_idx, -1]
        radii = np.maximum(
            self._first_radii(centres),
            np.where(np.isfinite(kth_distances), kth_distances, 0),
        )
        is_unverified = np.ones((len(query_idx), len(self.ids)), bool)
        while len(query_idx):
            collisions = self.count_collisions(centres, radii)
            is_candidate = collisions >= self.threshold
            query_rows, vector_idx = np.divmod(
                np.flatnonzero(is_candidate & is_unverified), len(self.ids)
            )
            self._verify(batch, query_idx[query_rows], vector_idx)
            is_unverified &= ~is_candidate

            is_active = (batch.distances[query_idx, -1] > radii) & is_unverified.any(
                axis=1
            )
            query_idx = query_idx[is_active]
            centres = centres[is_active]
            is_unverified = is_unverified[is_active]
            # Collision counts grow more slowly than the radius, so this factor never overshoots the next candidate.
            growth = self.threshold / (collisions[is_active] * is_unverified).max(
                axis=1, initial=1
            )
            radii = np.minimum(
                radii[is_active] * growth.clip(MIN_GROWTH, MAX_GROWTH),
                batch.distances[query_idx, -1],
            )

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Estimate initial radii from the gap between adjacent projected values, staying well above rounding error."""
        quartiles = self.sorted[:, [len(self.ids) // 4, 3 * len(self.ids) // 4]]
        gap = max(
            np.median(np.ptp(quartiles, axis=1)) / len(self.ids),
            np.finfo(np.float64).tiny,
        )
        return np.maximum(gap, 1e-9 * np.abs(centres).max(axis=1))

    def _window(
        self, projection: int, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        start = (
            np.searchsorted(self.sorted[projection], lower_bounds, "left")
            // self.step_rows
        )
        stop = -(
            -np.searchsorted(self.sorted[projection], upper_bounds, "right")
            // self.step_rows
        )
        return self.before_step[projection].take(stop, axis=0) ^ self.before_step[
            projection
        ].take(start, axis=0)

    def _verify(
        self, batch: QueryBatch, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> None:
        self.n_verified += len(vector_idx)
        distances = np.empty(len(vector_idx))
        for chunk in row_chunks(len(vector_idx), self.vectors.shape[1]):
            diffs = self.vectors.take(vector_idx[chunk], axis=0)
            diffs -= batch.queries.take(query_idx[chunk], axis=0)
            distances[chunk] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        batch.offer(query_idx, self.ids[vector_idx], distances)


def collision_threshold(projections: int) -> int:
    """Return the collision count that a vector within the radius reaches in all but `FALSE_NEGATIVE_RATE` of cases."""
    prob = 2 * NormalDist().cdf(WINDOW_HALF_WIDTH) - 1
    distribution = NormalDist(
        projections * prob, math.sqrt(projections * prob * (1 - prob))
    )
    return max(1, math.floor(distribution.inv_cdf(FALSE_NEGATIVE_RATE)))


def random_projections(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate projection directions from the rows of random rotation matrices.

    Rows are scaled so that the projected difference of two vectors has a standard deviation equal to their distance.
    Orthogonal directions give collision counts with lower variance than independent ones.
    """
    rng = np.random.default_rng(seed)
    rotations = [
        np.linalg.qr(rng.normal(size=(dim, min(dim, count))))[0].T
        for _ in range(0, count, dim)
    ]
    return np.concatenate(rotations)[:count] * math.sqrt(dim)


def _prefix_bitsets(order: np.ndarray, step_rows: int) -> np.ndarray:
    """Build a bitset of the vectors preceding each step of each projection. A window is the difference of two."""
    n_projections, n_vectors = order.shape
    bitsets = np.zeros(
        (
            n_projections,
            math.ceil(n_vectors / step_rows) + 1,
            math.ceil(n_vectors / WORD_BITS),
        ),
        "<u8",
    )
    next_step_offsets = (np.arange(n_vectors) // step_rows + 1) * bitsets.shape[2]
    word_idx, bit_idx = np.divmod(np.arange(n_vectors), WORD_BITS)
    bit_masks = np.uint64(1) << bit_idx.astype(np.uint64)
    for step_bitsets, vector_idx in zip(bitsets, order):
        np.add.at(
            step_bitsets.ravel(),
            next_step_offsets + word_idx[vector_idx],
            bit_masks[vector_idx],
        )
    return np.cumsum(bitsets, axis=1, out=bitsets)


def _add_bitsets(bitsets: Iterator[np.ndarray]) -> list[np.ndarray]:
    """Sum bitsets per position with a carry-save adder. Return the counts as bit planes, least significant first."""
    bit_planes = []
    while (total := next(bitsets, None)) is not None:
        carries = []
        for first in bitsets:
            second, half_sum = next(bitsets, 0), total ^ first
            carries.append((total & first) | (half_sum & second))
            total = half_sum ^ second
        bit_planes.append(total)
        bitsets = iter(carries)
    return bit_planes
