"""Tests for k-means and the clustering jobs."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from stargauge.models import kmeans
from stargauge.plans import clusters
from stargauge.sources.inputs import Inputs, read_table
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def blobs():
    """Return points from 12 blobs, with duplicate and zero vectors, and centres with a duplicate and an outlier."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, 5))[rng.integers(0, 12, 600)] + rng.normal(
        0, 0.6, (600, 5)
    )
    points[:20], points[20:23] = points[0], 0
    centres = np.vstack([points[[30, 30, 31, 32, 33, 34, 35]], np.full(5, 99.0)])
    return points.astype(np.float32).astype(float), centres


@pytest.fixture(scope="module")
def blob_data(blobs, tmp_path_factory):
    points, centres = blobs
    tables = {
        "word_vectors": [(f"w{i}", point) for i, point in enumerate(points.tolist())],
        "cluster_centres": [
            (10 * i - 7, centre) for i, centre in enumerate(centres.tolist())
        ][::-1],
    }
    return write_tables(tmp_path_factory.mktemp("blobs"), tables)


def assert_matches_reference_lloyd(spark, blobs, blob_data, output_dir, iterations):
    points, centres = blobs
    expected_centres = brute_force.run_lloyd_kmeans(points, centres, iterations)
    assignments, distances = brute_force.nearest(points, expected_centres)
    expected = [
        (f"w{i}", 10 * int(cluster_index) - 7, distances[i])
        for i, cluster_index in enumerate(assignments)
    ]
    result_df = clusters.refine_cluster_centres(
        spark, blob_data, output_dir, max_iterations=iterations
    )
    assert_same_rows(result_df.collect(), expected)
    stored_centres = sorted(
        spark.read.parquet(f"{output_dir}/refined_centres").collect()
    )
    np.testing.assert_allclose(
        [row.centre for row in stored_centres], expected_centres, atol=1e-12
    )


@pytest.mark.parametrize("iterations", [0, 2, 50])
def test_refined_centres_match_reference_lloyd(
    spark, blobs, blob_data, tmp_path, iterations
):
    assert_matches_reference_lloyd(spark, blobs, blob_data, tmp_path, iterations)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_refines_centres_without_broadcast(spark, blobs, blob_data, tmp_path):
    assert_matches_reference_lloyd(spark, blobs, blob_data, tmp_path, 2)


def test_fit_selects_best_restart_with_cost_comparable_to_mllib(
    spark, blobs, blob_data, tmp_path
):
    points, _ = blobs
    rows = sorted(
        clusters.fit_cluster_centres(
            spark, blob_data, tmp_path, num_clusters=40
        ).collect()
    )
    assignments, distances = brute_force.nearest(
        points, np.array([row.centre for row in rows])
    )
    for cluster_index, row in enumerate(rows):
        assert row.n_words == np.sum(assignments == cluster_index)
        assert row.sq_error == pytest.approx(
            distances[assignments == cluster_index].sum()
        )
        assert row.centre == pytest.approx(
            points[assignments == cluster_index].mean(axis=0)
        )

    costs = [
        row.cost for row in spark.read.parquet(f"{tmp_path}/kmeans_starts").collect()
    ]
    assert len(set(costs)) == 5
    assert distances.sum() == pytest.approx(min(costs))
    features_df = read_table(spark, blob_data, "word_vectors").select(
        array_to_vector("vector").alias("features")
    )
    assert (
        min(costs)
        <= 1.05
        * KMeans(k=40, initMode="random", maxIter=50, seed=50)
        .fit(features_df)
        .summary.trainingCost
    )

    assigned_df = clusters.assign_word_clusters(
        spark, Inputs(blob_data, {"cluster_centres": f"{tmp_path}/cluster_centres"})
    )
    assert dict(assigned_df.groupBy("centre_id").count().collect()) == {
        row.cluster_index: row.n_words for row in rows
    }


def assert_each_vector_is_its_own_cluster(rows, data_dir):
    vectors = brute_force.word_vectors(data_dir)
    word_counts = brute_force.count_corpus_words(data_dir)
    assert sorted(row.word for row in rows) == sorted(
        vectors.keys() & word_counts.keys()
    )
    assert all(row.sq_distance == 0 for row in rows)
    pairs = {(row.cluster_index, tuple(vectors[row.word])) for row in rows}
    assert (
        len(pairs)
        == len({cluster for cluster, _ in pairs})
        == len({vector for _, vector in pairs})
        < len(rows)
    )


def test_small_vocabulary_yields_one_cluster_per_distinct_vector(
    spark, awkward_data, tmp_path
):
    rows = clusters.vocabulary_clustering(spark, awkward_data, tmp_path).collect()
    assert_each_vector_is_its_own_cluster(rows, awkward_data)
    assert spark.read.parquet(f"{tmp_path}/cluster_preview").count() == 10


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_fits_centres_without_broadcast(spark, awkward_data):
    rows = clusters.vocabulary_clustering(spark, awkward_data, starts=2).collect()
    assert_each_vector_is_its_own_cluster(rows, awkward_data)


def test_empty_vocabulary_yields_no_clusters(spark, reviewless_data):
    assert clusters.vocabulary_clustering(spark, reviewless_data).collect() == []


def test_assigns_reviews_to_nearest_theme_with_theme_statistics(
    spark, awkward_data, tmp_path
):
    rows = clusters.discover_review_themes(
        spark, awkward_data, tmp_path, num_themes=8, starts=2
    ).collect()
    centres = np.array(
        [
            theme.centre
            for theme in sorted(spark.read.parquet(f"{tmp_path}/themes").collect())
        ]
    )
    vectors = brute_force.word_vectors(awkward_data)
    assignments = []
    for review in read_rows(awkward_data, "reviews"):
        if token_vectors := [
            vectors[word]
            for word in brute_force.tokens(review["review_text"])
            if word in vectors
        ]:
            [theme], [distance] = brute_force.nearest(
                np.mean(token_vectors, axis=0, keepdims=True), centres
            )
            assignments.append((review, len(token_vectors), int(theme), distance))
    expected = []
    for review, n_known_tokens, theme, distance in assignments:
        members = [
            other_review
            for other_review, _, other_theme, _ in assignments
            if other_theme == theme
        ]
        ratings = [
            member["overall"] for member in members if brute_force.is_rated(member)
        ]
        expected.append(
            (
                review["review_id"],
                n_known_tokens,
                theme,
                distance,
                len(members),
                np.mean(ratings),
            )
        )
    assert_same_rows(rows, expected)


def test_empty_reviews_table_yields_no_themes(spark, reviewless_data):
    assert clusters.discover_review_themes(spark, reviewless_data).collect() == []


@pytest.mark.parametrize("tie_decimals", [None, 1])
@pytest.mark.parametrize(
    "scale, shift", [(1, 0), (1e-4, 1), (1e-22, 0), (1e19, 0), (1e40, 0)]
)
def test_single_precision_assignments_match_double_precision(
    blobs, scale, shift, tie_decimals
):
    points, centres = (scale * matrix + shift for matrix in blobs)
    [assignments] = kmeans.nearest_centre_indices(points, [centres], tie_decimals)
    np.testing.assert_array_equal(
        assignments, kmeans.nearest_centres(points, centres, tie_decimals)[0]
    )


def test_double_precision_fallback_is_rare_with_many_centres(monkeypatch):
    points, centres = np.random.default_rng(4).normal(size=(2, 2000, 100))
    exact_nearest = kmeans.nearest_centres
    rechecked_points = []

    def spy_nearest_centres(ambiguous_points, *args):
        rechecked_points.extend(ambiguous_points)
        return exact_nearest(ambiguous_points, *args)

    monkeypatch.setattr(kmeans, "nearest_centres", spy_nearest_centres)
    np.testing.assert_array_equal(
        kmeans.nearest_centre_indices(points, [centres], None)[0],
        exact_nearest(points, centres, None)[0],
    )
    assert len(rechecked_points) < 0.02 * len(points)
