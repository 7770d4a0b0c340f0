"""Tokenisation and vocabulary jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.contexts import count_context_pairs
from stargauge.operators.lookup import join_words
from stargauge.operators.sketches import (
    estimate_frequent_words,
    estimate_vocabulary_growth,
)
from stargauge.operators.tokens import drop_stop_words
from stargauge.operators.vocabulary import count_words_and_texts, count_words
from stargauge.plans.steps import (
    read_corpus_documents,
    read_review_documents,
    materialize_token_corpus,
)
from stargauge.registry import job
from stargauge.settings import CONTEXT_WINDOW, MIN_WORD_COUNT
from stargauge.sources.inputs import Data, read_table
from stargauge.sources.outputs import Outputs


@job
def store_token_corpus(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Tokenise the unlabelled corpus and write it to `token_corpus` for reuse by training jobs."""
    corpus = materialize_token_corpus(Outputs(spark, output), data, reuse=False)
    return corpus.select(
        "corpus_id",
        F.size("tokens").alias("n_tokens"),
        F.array_join("tokens", " ").alias("tokens_text"),
    )


@job
def remove_stop_words(spark: SparkSession, data: Data) -> DataFrame:
    """Return each review's tokens after stop word removal, with the token counts before and after."""
    documents = read_review_documents(spark, data).withColumn(
        "n_tokens", F.size("tokens")
    )
    return drop_stop_words(documents, read_table(spark, data, "stop_words")).select(
        "review_id",
        "n_tokens",
        F.size("tokens").alias("n_kept"),
        F.array_join("tokens", " ").alias("kept_text"),
    )


@job
def corpus_vocabulary(
    spark: SparkSession, data: Data, *, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """List the corpus vocabulary with word counts, flagging words frequent enough for embedding training."""
    return count_words_and_texts(read_corpus_documents(spark, data)).withColumn(
        "trainable", F.col("n_tokens") >= min_count
    )


@job
def word_context_pairs(
    spark: SparkSession,
    data: Data,
    *,
    window: int = CONTEXT_WINDOW,
    min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Count co-occurrences of frequent corpus words in a context window, the training signal for word vectors."""
    documents = read_corpus_documents(spark, data)
    return count_context_pairs(
        documents, count_words(documents).filter(F.col("n_tokens") >= min_count), window
    )


@job
def vocabulary_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Count, per year, the tokens covered by the stored vectors and clusters, and the reviews with no coverage.

    Reviews without a year are listed under year 0.
    """
    vectors = read_table(spark, data, "word_vectors").select(
        "word", F.lit(True).alias("has_vector")
    )
    clusters = read_table(spark, data, "word_clusters").select(
        "word", F.lit(True).alias("has_cluster")
    )
    # Use an empty word as a placeholder so that reviews without tokens are still counted.
    occurrences = (
        read_review_documents(spark, data, "review_year")
        .select(
            "review_id",
            "review_year",
            F.posexplode_outer("tokens").alias("position", "word"),
        )
        .fillna({"review_year": 0, "word": ""})
    )
    is_token = F.col("position").isNotNull()
    review_coverage = (
        join_words(occurrences, vectors.join(clusters, "word", "full"), "left")
        .groupBy("review_id", "review_year")
        .agg(
            F.count_if(is_token).alias("n_tokens"),
            F.count_if(is_token & F.col("has_vector")).alias("n_vector_tokens"),
            F.count_if(is_token & F.col("has_cluster")).alias("n_cluster_tokens"),
        )
    )
    return review_coverage.groupBy("review_year").agg(
        F.count("*").alias("n_reviews"),
        *(
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_vector_tokens", "n_cluster_tokens")
        ),
        F.count_if(F.col("n_vector_tokens") == 0).alias("n_reviews_no_vector"),
        F.count_if(F.col("n_cluster_tokens") == 0).alias("n_reviews_no_cluster"),
    )


@job
def approx_vocabulary_size(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate yearly and cumulative distinct word counts, to size the hash space and embeddings."""
    dated_documents = read_review_documents(spark, data, "review_year").filter(
        F.col("review_year").isNotNull()
    )
    return estimate_vocabulary_growth(dated_documents, "review_year")


@job
def approx_frequent_words(
    spark: SparkSession, data: Data, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent review words with a sketch, and flag those that are already stop words."""
    frequent_words = estimate_frequent_words(
        read_review_documents(spark, data), min_share
    )
    stop_words = (
        read_table(spark, data, "stop_words")
        .distinct()
        .withColumn("is_stop_word", F.lit(True))
    )
    return frequent_words.join(stop_words, "word", "left").fillna(
        {"is_stop_word": False}
    )
