"""Tests for collision-counting nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from stargauge.llm import collisions, neighbours, queries
from tests.llm import brute_force
from tests.llm.rows import read_parquet_rows, table, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_compute_recall(result_df, vectors, query_ids):
    """Validate the result's ranks and scores, and return recall@10."""
    rows = result_df.orderBy("rank").collect()
    hits = 0
    for query_id in query_ids:
        retrieved = [row for row in rows if row.query_id == query_id]
        exact = brute_force.nearest(query_id, vectors, len(vectors))
        distances = {vec_id: distance for distance, vec_id in exact}
        assert [row["rank"] for row in retrieved] == list(range(1, 11))
        true_scores = [(distances[row.vec_id], row.vec_id) for row in retrieved]
        assert [(row.score, row.vec_id) for row in retrieved] == sorted(true_scores)
        hits += len(
            {row.vec_id for row in retrieved} & {vec_id for _, vec_id in exact[:10]}
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_vectors(spark, larger_data):
    vectors = dict(read_parquet_rows(larger_data, "embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        check_and_compute_recall(
            queries.embedding_neighbours(spark, larger_data), vectors, query_ids
        )
        >= 0.9
    )


def test_recall_across_shards_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(1500, 24))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items(), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = neighbours.nearest_neighbours(
        queries_df, vectors_df, shard_rows=400, query_block_rows=8
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 1500, 50)) >= 0.97


@pytest.mark.parametrize(("width", "scale"), [(64, 1.0), (3, 1e-6), (300, 1e9)])
def test_search_prunes_most_candidates_at_any_scale(width, scale):
    matrix = np.random.default_rng(1).normal(size=(6000, width))
    matrix = scale * (
        matrix
        + np.repeat(np.random.default_rng(2).normal(size=(30, width)), 200, axis=0)
    )
    ids = np.arange(len(matrix))
    vectors = dict(enumerate(matrix))
    index = collisions.CollisionIndex(
        ids,
        matrix,
        collisions.random_projections(neighbours.PROJECTIONS, width, seed=0),
    )
    query_batch = collisions.QueryBatch(ids[::300], matrix[::300], 10)
    index.search(query_batch)
    exact = [
        {vec_id for _, vec_id in brute_force.nearest(query_id, vectors)}
        for query_id in ids[::300]
    ]
    assert (
        np.mean(
            [
                len(true_ids & set(retrieved_ids))
                for retrieved_ids, true_ids in zip(query_batch.ids, exact)
            ]
        )
        >= 9.5
    )
    assert index.n_verified < 0.1 * len(exact) * len(matrix)


@pytest.mark.parametrize("projections", [1, 2, 7, 128, 300])
def test_collision_counts_match_brute_force(projections):
    matrix = np.random.default_rng(3).normal(size=(100, 5))
    radii = np.array([0.01, 0.5, 2.0, 100.0])
    projection_matrix = collisions.random_projections(projections, 5, seed=0)
    centres = matrix[:4] @ projection_matrix.T
    in_window = (
        np.abs(matrix @ projection_matrix.T - centres[:, None])
        <= collisions.WINDOW_HALF_WIDTH * radii[:, None, None]
    )
    counts = collisions.CollisionIndex(
        np.arange(100), matrix, projection_matrix
    ).count_collisions(centres, radii)
    assert np.array_equal(counts, in_window.sum(axis=2))


def test_neighbours_merge_across_segments_regardless_of_row_order(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 24))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    forward_df, reversed_df = (
        neighbours.nearest_neighbours(
            df.filter("vec_id % 50 = 0"), df, segment_rows=130
        )
        for df in (
            table(spark, vectors.items(), SCHEMA),
            table(spark, reversed(vectors.items()), SCHEMA),
        )
    )
    assert check_and_compute_recall(forward_df, vectors, range(0, 1500, 50)) >= 0.97
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [0.0, 1.0]),
        (3, [3.0, 5.0]),
        (2, [-3.0, 5.0]),
        (2, [-3.0, 5.0]),
        (None, [0.0, 1.0]),
        (4, [1.0] * 3),
    ]
    vectors_df = table(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    expected = [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 6.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 6.0),
    ]
    assert (
        collect_sorted_rows(neighbours.nearest_neighbours(vectors_df, vectors_df))
        == expected
    )
    empty_df = table(spark, [], SCHEMA)
    assert neighbours.nearest_neighbours(vectors_df, empty_df).count() == 0
    assert neighbours.nearest_neighbours(empty_df, vectors_df).count() == 0
