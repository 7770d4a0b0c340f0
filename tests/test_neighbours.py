"""Test exact and approximate nearest-neighbour search over word vectors."""

from collections import defaultdict

import numpy as np
import pytest

from stargauge.models import neighbour_tables
from stargauge.operators import tiles
from stargauge.plans import embeddings
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.tables import read_rows, write_tables


def write_embedding_data(data_dir, matrix):
    return write_tables(
        data_dir,
        {"word_vectors": [(f"w{i}", row) for i, row in enumerate(matrix.tolist())]},
    )


def test_nearest_words_breaks_ties_by_word_and_ignores_magnitude(spark, tmp_path):
    vectors = {
        "q": [1, 0],
        "a": [2, 0],
        "c": [1, -1],
        "b": [1, 1],
        "d": [-1, 0],
        "zero": [0, 0],
    }
    data = write_tables(tmp_path, {"word_vectors": list(vectors.items())})
    expected = [(1, "a", 1.0), (2, "b", 0.5**0.5), (3, "c", 0.5**0.5), (4, "d", -1.0)]
    assert_same_rows(
        embeddings.nearest_words(spark, data, word="q").collect(), expected
    )
    assert_same_rows(
        embeddings.nearest_words(spark, data, word="q", top=2).collect(), expected[:2]
    )


@pytest.mark.parametrize(
    "job", [embeddings.nearest_words, embeddings.reviews_nearest_to_word]
)
@pytest.mark.parametrize("word", ["unheard", "zero"])
def test_missing_or_zero_query_vector_is_logged(spark, awkward_data, caplog, job, word):
    assert job(spark, awkward_data, word=word).collect() == []
    assert f"'{word}' has no vector" in caplog.text


@pytest.mark.parametrize(
    "job", [embeddings.nearest_words_all, embeddings.approx_nearest_words]
)
def test_small_vocabulary_returns_all_other_words(spark, awkward_data, job):
    expected = brute_force.find_nearest_neighbours(
        brute_force.word_vectors(awkward_data), 40
    )
    assert_same_rows(job(spark, awkward_data).collect(), expected)


@pytest.mark.parametrize(
    "job", [embeddings.nearest_words_all, embeddings.approx_nearest_words]
)
@pytest.mark.parametrize(
    "matrix",
    [np.zeros((0, 2)), np.zeros((2, 2)), np.ones((1, 2))],
    ids=["none", "zeros", "one"],
)
def test_fewer_than_two_nonzero_vectors_returns_no_rows(spark, tmp_path, job, matrix):
    assert job(spark, write_embedding_data(tmp_path, matrix)).collect() == []


@pytest.mark.parametrize("tile_rows", [tiles.TILE_ROWS, 70])
def test_exact_search_handles_duplicate_vectors(
    spark, tmp_path, monkeypatch, tile_rows
):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
    matrix = np.random.default_rng(1).integers(-3, 4, (450, 6)).astype(float)
    matrix[::3] = matrix[0]
    data = write_embedding_data(tmp_path, matrix)
    expected = brute_force.find_nearest_neighbours(brute_force.word_vectors(data), 40)
    rows = embeddings.nearest_words_all(spark, data).collect()
    assert_same_rows(rows, expected)
    similarities = {(row.word, row.neighbour): row.similarity for row in rows}
    assert all(
        similarities.get(pair[::-1], similarity) == similarity
        for pair, similarity in similarities.items()
    )


@pytest.mark.parametrize("spread", [0.4, 100.0], ids=["clustered", "shapeless"])
def test_approximate_search_reaches_90_percent_recall(spark, tmp_path, spread):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 20))[rng.integers(0, 30, 2000)] + rng.normal(
        0, spread, (2000, 20)
    )
    data = write_embedding_data(tmp_path, matrix)
    vectors = brute_force.word_vectors(data)
    top_k_thresholds = {
        word: similarity
        for word, rank, _, similarity in brute_force.find_nearest_neighbours(
            vectors, 40
        )
        if rank == 40
    }

    actual = (
        embeddings.approx_nearest_words(spark, data)
        .toPandas()
        .sort_values(["word", "rank"])
    )
    unit_vectors = {
        word: vector / np.linalg.norm(vector) for word, vector in vectors.items()
    }
    cosines = [
        unit_vectors[word] @ unit_vectors[neighbour]
        for word, neighbour in zip(actual.word, actual.neighbour)
    ]
    np.testing.assert_allclose(actual.similarity, cosines, atol=1e-12)
    assert (
        not actual.duplicated(["word", "neighbour"]).any()
        and (actual.word != actual.neighbour).all()
    )
    assert (actual["rank"] == actual.groupby("word").cumcount() + 1).all()
    assert (
        actual.similarity >= actual.word.map(top_k_thresholds) - 1e-9
    ).sum() >= 0.9 * 40 * len(vectors)


def test_exact_and_approximate_search_prune_most_pairs_of_clustered_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(25, 8))[rng.integers(0, 25, 5000)] + rng.normal(
        0, 0.15, (5000, 8)
    )
    vectors_df = spark.read.parquet(
        f"{write_embedding_data(tmp_path, matrix)}/word_vectors.parquet"
    )
    ivf_index = neighbour_tables.build_ivf_index(vectors_df, len(matrix), seed=0)

    def compute_candidate_fraction(probes_df):
        return (
            sum(
                ivf_index.sizes[row.homes].sum()
                for row in probes_df.select("homes").collect()
            )
            / len(matrix) ** 2
        )

    assert (
        compute_candidate_fraction(neighbour_tables.select_exact_probes(ivf_index, 40))
        < 0.3
    )
    assert (
        compute_candidate_fraction(
            neighbour_tables.select_approximate_probes(ivf_index, 40, 0.95, seed=0)
        )
        < 0.1
    )


def test_similar_products(spark, larger_data):
    vectors = brute_force.word_vectors(larger_data)
    means_by_product = defaultdict(list)
    for review in read_rows(larger_data, "reviews"):
        mean = brute_force.mean_vector(
            brute_force.tokens(review["review_text"]), vectors
        )
        if mean is not None and review["product_id"] is not None:
            means_by_product[review["product_id"]].append(mean)
    exact = brute_force.find_nearest_neighbours(
        {
            product: np.mean(means, axis=0)
            for product, means in means_by_product.items()
        },
        40,
    )
    actual = {
        row[:2]: row.similarity
        for row in embeddings.similar_products(spark, larger_data).collect()
    }
    hits = [
        (actual[product, other], cosine)
        for product, _, other, cosine in exact
        if (product, other) in actual
    ]
    assert len(hits) >= 0.9 * len(exact)
    np.testing.assert_allclose(*zip(*hits), atol=1e-9)


def test_query_vector_is_not_replicated_per_probed_block(spark, tmp_path, monkeypatch):
    matrix = np.random.default_rng(4).normal(size=(600, 10))
    vectors_df = spark.read.parquet(
        f"{write_embedding_data(tmp_path, matrix)}/word_vectors.parquet"
    )
    ivf_index = neighbour_tables.build_ivf_index(vectors_df, len(matrix), seed=0)
    single_block_rows = sorted(
        neighbour_tables.find_approximate_neighbours(vectors_df, 10).collect()
    )
    monkeypatch.setattr(tiles, "TILE_ROWS", 50)
    assert ivf_index.packs.max() >= 10
    assert neighbour_tables.select_approximate_probes(
        ivf_index, 10, 0.95, seed=0
    ).count() == len(matrix)
    assert (
        sorted(neighbour_tables.find_approximate_neighbours(vectors_df, 10).collect())
        == single_block_rows
    )
