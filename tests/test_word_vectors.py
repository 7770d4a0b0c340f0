"""Tests for word vector training."""

import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import functions as F

from stargauge.models import word2vec
from stargauge.plans import embeddings
from stargauge.runtime.arrays import to_lists
from stargauge.runtime.session import setting
from stargauge.sources.inputs import Inputs
from tests import brute_force
from tests.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def trained(spark, larger_data, tmp_path_factory):
    """Train word vectors and return the synonyms of 'pet', the output directory and the saved vectors."""
    output_dir = tmp_path_factory.mktemp("trained")
    synonyms = embeddings.word_embedding_synonyms(
        spark, larger_data, output_dir
    ).collect()
    return (
        synonyms,
        output_dir,
        sorted(spark.read.parquet(f"{output_dir}/word_vectors").collect()),
    )


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def compute_context_similarities(data_dir, words):
    """Return pairwise cosine similarities between the words' co-occurrence count vectors."""
    word_to_index = {word: index for index, word in enumerate(words)}
    counts = np.zeros((len(words), len(words)))
    for row in read_rows(data_dir, "review_corpus"):
        token_ids = [
            word_to_index[word]
            for word in brute_force.tokens(row["review_text"])
            if word in word_to_index
        ]
        for distance in range(1, 6):
            np.add.at(counts, (token_ids[:-distance], token_ids[distance:]), 1)
    return compute_cosine_similarities(counts + counts.T)


def test_every_frequent_word_gets_a_vector(trained, larger_data):
    _, _, rows = trained
    expected_counts = {
        word: count
        for word, count in brute_force.count_corpus_words(larger_data).items()
        if count >= 5
    }
    assert {row.word: row.n_tokens for row in rows} == expected_counts
    matrix = np.array([row.vector for row in rows])
    assert (
        matrix.shape == (len(expected_counts), 100)
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )


def test_saved_model_preserves_vectors_and_synonyms(trained):
    synonyms, output_dir, rows = trained
    model = Word2VecModel.load(f"{output_dir}/word2vec_model")
    assert {row.word: list(row.vector) for row in model.getVectors().collect()} == {
        r.word: r.vector for r in rows
    }
    assert [row.rank for row in synonyms] == list(range(1, 41))
    expected = [similarity for _, similarity in model.findSynonymsArray("pet", 40)]
    assert [row.similarity for row in synonyms] == pytest.approx(expected, abs=1e-5)


def test_saved_model_data_is_readable_as_word_vectors_table(spark, trained):
    synonyms, output_dir, _ = trained
    inputs = Inputs(tables={"word_vectors": f"{output_dir}/word2vec_model/data"})
    assert embeddings.nearest_words(spark, inputs).collect() == synonyms


def test_words_with_similar_contexts_get_similar_vectors(trained, larger_data):
    synonyms, _, rows = trained
    words = [row.word for row in rows]
    context_similarities = compute_context_similarities(larger_data, words)
    similarity_to_pet = dict(zip(words, context_similarities[words.index("pet")]))
    assert np.mean([similarity_to_pet[row.word] for row in synonyms]) > np.mean(
        list(similarity_to_pet.values())
    )

    is_frequent = np.array([row.n_tokens >= 50 for row in rows])
    neighbours = (context_similarities - np.eye(len(words)))[is_frequent][
        :, is_frequent
    ].argmax(axis=1)
    vector_similarities = compute_cosine_similarities(
        np.array([row.vector for row in rows])[is_frequent]
    )
    assert (
        vector_similarities[np.arange(len(neighbours)), neighbours].mean()
        > vector_similarities.mean() + 0.1
    )


def write_corpus_data(data_dir, texts):
    return write_tables(data_dir, {"review_corpus": list(enumerate(texts))})


@pytest.mark.parametrize(
    "texts, words", [([], []), (["pet pet", None], []), (["pet " * 5], ["pet"])]
)
def test_empty_and_single_word_vocabularies(spark, tmp_path, texts, words):
    data = write_corpus_data(tmp_path, texts)
    assert [
        row.word
        for row in embeddings.train_word_vectors(spark, data).collect()
        if any(row.vector)
    ] == words
    assert embeddings.word_embedding_synonyms(spark, data).collect() == []


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_vectors_are_independent_of_memory_settings_and_partition_count(
    spark, trained, larger_data, tmp_path
):
    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        rows = sorted(
            embeddings.train_word_vectors(spark, larger_data, tmp_path).collect()
        )
    assert rows == trained[2]
    assert Word2VecModel.load(f"{tmp_path}/word2vec_model").getVectors().count() == len(
        rows
    )


def test_nearest_neighbours_are_not_concentrated_in_same_block(spark, trained):
    block = F.pmod(F.xxhash64("word"), F.lit(word2vec.MIN_BLOCKS))
    rows = (
        spark.read.parquet(f"{trained[1]}/word_vectors")
        .filter("n_tokens >= 20")
        .select(block, "vector")
        .collect()
    )
    blocks, vectors = map(np.array, zip(*rows))
    neighbours = np.argsort(-compute_cosine_similarities(vectors), axis=1)[:, 1:11]
    assert np.mean(blocks[neighbours] == blocks[:, None]) < 0.4


def test_tile_training_peak_memory_is_below_total_pair_size():
    n_words, word_ids = 1000, np.arange(1000)

    def generate_tile_batches():
        keys = {
            "number": np.tile(word_ids, 2),
            "is_context": np.repeat([False, True], n_words),
        }
        vectors = pa.nulls(2 * n_words, pa.list_(pa.float32()))
        constants = {"tile": 0, "word": "w", "n_tokens": 5, "run": None}
        yield pa.record_batch(
            {
                **keys,
                "vector": vectors,
                **{name: [constants[name]] * 2 * n_words for name in constants},
            }
        )
        for word_id in word_ids:
            columns = np.full(n_words, word_id), word_ids, np.ones(n_words)
            pairs = np.rec.fromarrays(columns, dtype=word2vec.STORED_PAIR_TYPE)
            yield pa.record_batch({"run": [word_id], "pairs": [pairs.tobytes()]})

    tracemalloc.start()
    try:
        trained_vectors = pa.Table.from_batches(
            word2vec._TrainingRound(0, 1, 4, 0).train(generate_tile_batches())
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.isfinite(trained_vectors["vector"].to_pylist()).sum() == 2 * n_words * 4
    assert peak_bytes < 16 * n_words**2


def test_task_keeps_single_copy_of_vectors_in_memory():
    n_words, vector_size, n_output_values = 20_000, 100, 0

    def generate_tile_batches():
        for indices in np.split(np.arange(2 * n_words), 40):
            keys = {"number": indices % n_words, "is_context": indices >= n_words}
            vectors = to_lists(np.ones((len(indices), vector_size), np.float32))
            constants = {"tile": 0, "word": "w", "n_tokens": 5, "run": None}
            yield pa.record_batch(
                {
                    **keys,
                    "vector": vectors,
                    **{name: [constants[name]] * len(indices) for name in constants},
                }
            )

    # Arrow lazily imports modules on its first batch. Warm it up so they don't count towards task memory.
    next(generate_tile_batches())
    arrow_baseline, peak_bytes = pa.total_allocated_bytes(), 0

    def record_peak_memory(frame, event, arg):
        nonlocal peak_bytes
        peak_bytes = max(
            peak_bytes,
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline,
        )

    tracemalloc.start()
    sys.setprofile(record_peak_memory)
    try:
        for batch in word2vec._TrainingRound(0, 1, vector_size, 0).train(
            generate_tile_batches()
        ):
            n_output_values += np.count_nonzero(
                batch["vector"].flatten().to_numpy() == 1
            )
    finally:
        sys.setprofile(None)
        tracemalloc.stop()
    assert n_output_values == 2 * n_words * vector_size
    assert peak_bytes < 1.5 * 4 * n_output_values
