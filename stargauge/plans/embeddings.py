"""Jobs for word vector training, mean embeddings and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.vectors import element_sum, l2_norm, mean_array
from stargauge.models.neighbour_tables import (
    find_exact_neighbours,
    find_approximate_neighbours,
)
from stargauge.models.neighbours import find_most_similar, get_query_vector, synonyms
from stargauge.models.word2vec import MIN_BLOCKS, fit_word_vectors, build_model_metadata
from stargauge.operators.embeddings import compute_mean_embeddings, get_vector_size
from stargauge.operators.vocabulary import filter_to_used_words
from stargauge.plans.steps import (
    read_corpus_documents,
    read_review_documents,
    materialize_token_corpus,
)
from stargauge.registry import job
from stargauge.runtime.scratch import checkpoint_table
from stargauge.runtime.sizing import spread
from stargauge.settings import (
    CONTEXT_WINDOW,
    MIN_WORD_COUNT,
    NEIGHBOURS,
    QUERY_WORD,
    SEED,
    VECTOR_SIZE,
)
from stargauge.sources import files
from stargauge.sources.inputs import Data, read_table
from stargauge.sources.outputs import Outputs


@job
def train_word_vectors(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    size: int = VECTOR_SIZE,
    window: int = CONTEXT_WINDOW,
    min_count: int = MIN_WORD_COUNT,
    min_blocks: int = MIN_BLOCKS,
    seed: int = SEED,
) -> DataFrame:
    """Train skip-gram vectors for words that occur at least `min_count` times in the corpus.

    Writes `token_corpus`, `word2vec_model` in MLlib's format, and the table `word_vectors`. At least `min_blocks`
    training tasks run in parallel.
    """
    outputs = Outputs(spark, output)
    vectors = fit_word_vectors(
        materialize_token_corpus(outputs, data),
        size,
        window,
        min_count,
        seed,
        min_blocks,
    )
    stored_vectors = outputs.write("word2vec_model/data", vectors)
    metadata = build_model_metadata(spark.version, size, window, min_count)
    files.write_bytes(
        spark, outputs.path("word2vec_model/metadata/part-00000"), metadata
    )
    return outputs.write("word_vectors", stored_vectors)


@job
def word_embedding_synonyms(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    word: str = QUERY_WORD,
    top: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Train and store word vectors, then list the nearest neighbours of `word` as a sanity check."""
    return synonyms(train_word_vectors(spark, data, output, seed=seed), word, top)


@job
def vocabulary_vectors(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Filter the stored embedding to the corpus vocabulary. Writes `vocabulary_vectors` and summarises each vector."""
    vectors = filter_to_used_words(
        read_table(spark, data, "word_vectors"), read_corpus_documents(spark, data)
    )
    stored = Outputs(spark, output).write("vocabulary_vectors", vectors)
    return stored.select(
        "word",
        element_sum("vector").alias("element_sum"),
        l2_norm("vector").alias("l2_norm"),
    )


@job
def review_mean_embeddings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the mean vector of each review's in-vocabulary words, one row per dimension."""
    embeddings = compute_mean_embeddings(
        read_review_documents(spark, data), read_table(spark, data, "word_vectors")
    )
    exploded = embeddings.select(
        "review_id", "n_known", F.posexplode("embedding").alias("dim", "value")
    )
    return exploded.select("review_id", "dim", "n_known", "value")


@job
def product_embeddings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the mean of each product's review embeddings, one row per dimension."""
    products = _compute_product_vectors(spark, data)
    exploded = products.select(
        "product_id", "n_reviews", F.posexplode_outer("mean").alias("dim", "value")
    )
    return exploded.select("product_id", "dim", "n_reviews", "value")


@job
def nearest_words(
    spark: SparkSession, data: Data, *, word: str = QUERY_WORD, top: int = NEIGHBOURS
) -> DataFrame:
    """List the nearest neighbours of `word` in the stored embedding."""
    return synonyms(read_table(spark, data, "word_vectors"), word, top)


@job
def nearest_words_all(
    spark: SparkSession, data: Data, *, top: int = NEIGHBOURS
) -> DataFrame:
    """Find the exact nearest neighbours of every word in the stored embedding."""
    return find_exact_neighbours(read_table(spark, data, "word_vectors"), top)


@job
def approx_nearest_words(
    spark: SparkSession,
    data: Data,
    *,
    top: int = NEIGHBOURS,
    recall: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Find the approximate nearest neighbours of every word, for vocabularies too large for exact search."""
    return find_approximate_neighbours(
        spread(read_table(spark, data, "word_vectors"), "word"), top, recall, seed
    )


@job
def reviews_nearest_to_word(
    spark: SparkSession, data: Data, *, word: str = QUERY_WORD, top: int = NEIGHBOURS
) -> DataFrame:
    """Run a semantic search for the reviews whose mean word vector is most similar to the vector of `word`."""
    vectors = read_table(spark, data, "word_vectors")
    embeddings = compute_mean_embeddings(read_review_documents(spark, data), vectors)
    return find_most_similar(
        embeddings, "review_id", "embedding", get_query_vector(vectors, word), top
    )


@job
def similar_products(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    top: int = NEIGHBOURS,
    recall: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Find each product's approximate nearest neighbours by mean review embedding. Writes `similar_products`."""
    products = checkpoint_table(
        _compute_product_vectors(spark, data)
        .select("product_id", "mean")
        .toDF("word", "vector")
    )
    neighbours = find_approximate_neighbours(
        spread(products, "word"), top, recall, seed
    )
    product_neighbours = neighbours.selectExpr(
        "word AS product_id", "neighbour AS neighbour_id", "similarity", "rank"
    )
    return Outputs(spark, output).write("similar_products", product_neighbours)


def _compute_product_vectors(spark: SparkSession, data: Data) -> DataFrame:
    vectors = read_table(spark, data, "word_vectors")
    documents = read_review_documents(spark, data, "product_id").filter(
        F.col("product_id").isNotNull()
    )
    mean = mean_array("embedding", get_vector_size(vectors)).alias("mean")
    return (
        compute_mean_embeddings(documents, vectors)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_reviews"), mean)
    )
