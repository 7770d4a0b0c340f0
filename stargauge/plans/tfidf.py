"""Jobs that build and inspect TF-IDF features. All of them remove stop words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.vectors import (
    element_sum,
    l2_norm,
    rounded_sort_key,
    vector_values,
)
from stargauge.operators.features import explode_features
from stargauge.operators.holdout import filter_train_and_validation, filter_train
from stargauge.operators.lookup import join_words
from stargauge.operators.ranking import get_top_k_per_group
from stargauge.operators.tfidf import (
    document_frequencies,
    compute_idf,
    term_counts,
    compute_tfidf,
    with_bucket,
)
from stargauge.operators.tokens import explode_tokens
from stargauge.operators.vocabulary import count_texts_per_word, count_words
from stargauge.plans.steps import (
    read_content_documents,
    read_or_compute_frequencies,
    materialize_tfidf_sets,
)
from stargauge.registry import job
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.scratch import checkpoint_table
from stargauge.settings import CUTOFF_YEAR
from stargauge.sources.inputs import Data, read_table
from stargauge.sources.outputs import Outputs


@job
def hashed_term_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count each review's tokens per hash bucket."""
    entries = explode_features(
        term_counts(read_content_documents(spark, data)), "bucket", "term_count"
    )
    return entries.withColumn("term_count", F.col("term_count").cast("int"))


@job
def idf_weights(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Fit each bucket's inverse document frequency. Writes `document_frequencies` for reuse."""
    frequencies = document_frequencies(term_counts(read_content_documents(spark, data)))
    stored_frequencies = Outputs(spark, output).write(
        "document_frequencies", frequencies
    )
    return compute_idf(stored_frequencies).withColumnRenamed("n_documents", "n_reviews")


@job
def tfidf_l2_vectors(spark: SparkSession, data: Data) -> DataFrame:
    """List each review's raw and L2-normalised TF-IDF values."""
    counts = term_counts(read_content_documents(spark, data))
    vectors = compute_tfidf(counts, read_or_compute_frequencies(spark, data, counts))
    entries = explode_features(
        vectors.withColumn("length", l2_norm(vector_values("features"))),
        "bucket",
        "tfidf",
    )
    unit_value = F.zeroifnull(F.try_divide("tfidf", "length")).alias("unit_value")
    return entries.select("review_id", "bucket", "tfidf", unit_value)


@job
def tfidf_train_only_idf(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """List TF-IDF values with IDF fitted on training reviews only, to prevent validation data leakage."""
    counts = term_counts(
        filter_train_and_validation(
            read_content_documents(spark, data, "split", cutoff_year=cutoff_year)
        )
    )
    vectors = compute_tfidf(counts, document_frequencies(filter_train(counts)))
    return explode_features(vectors, "bucket", "tfidf").select(
        "review_id", "bucket", "split", "tfidf"
    )


@job
def tfidf_feature_splits(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Store labelled TF-IDF vectors as training and validation sets, and summarise each stored vector.

    Writes `tfidf_sets`, partitioned by split, and the `document_frequencies` used to compute them.
    """
    values = vector_values("features")
    return materialize_tfidf_sets(
        Outputs(spark, output), data, cutoff_year, reuse=False
    ).select(
        "review_id",
        "split",
        "label",
        F.size(F.array_remove(values, 0.0)).alias("n_nonzero"),
        element_sum(values).alias("value_sum"),
        l2_norm(values).alias("l2_norm"),
    )


@job
def hash_collision_report(
    spark: SparkSession, data: Data, *, bits: tuple[int, ...] = (10, 12, 14, 16, 18, 20)
) -> DataFrame:
    """Report hash collisions between words at several bit widths, to help choose the number of buckets."""
    # Hash each word once at the largest width: the bucket at any smaller width is given by the low-order bits.
    words = with_bucket(
        count_words(read_content_documents(spark, data)), 1 << max(bits)
    )
    buckets = (
        words.withColumn("bits", F.explode(F.lit(list(bits))))
        .groupBy("bits", F.expr("bucket % shiftleft(1, bits)"))
        .agg(F.count("*").alias("n_words"), F.sum("n_tokens").alias("n_tokens"))
    )
    has_collision = F.col("n_words") > 1
    report = buckets.groupBy("bits").agg(
        F.sum("n_words").alias("n_words"),
        F.count("*").alias("n_buckets"),
        F.sum(F.when(has_collision, F.col("n_words"))).alias("n_colliding_words"),
        F.sum(F.when(has_collision, F.col("n_tokens"))).alias("n_colliding_tokens"),
        F.max("n_words").alias("max_bucket_words"),
    )
    return (
        create_small_dataframe(spark, zip(bits), "bits int")
        .join(report, "bits", "left")
        .fillna(0)
    )


@job
def product_top_terms(spark: SparkSession, data: Data, *, top: int = 10) -> DataFrame:
    """Return each product's top terms by total TF-IDF across its reviews, without feature hashing."""
    documents = read_content_documents(spark, data, "product_id")
    n_reviews = read_table(spark, data, "reviews").agg(F.count("*")).scalar()
    terms = (
        explode_tokens(documents.filter(F.col("product_id").isNotNull()))
        .groupBy("product_id", "word")
        .agg(F.count("*").alias("term_count"))
    )
    scored_terms = join_words(
        terms, checkpoint_table(count_texts_per_word(documents))
    ).withColumn(
        "score", F.col("term_count") * F.log((n_reviews + 1) / (F.col("n_texts") + 1))
    )
    top_terms = get_top_k_per_group(
        scored_terms, "product_id", rounded_sort_key("score"), "word", top
    )
    return top_terms.select("product_id", "rank", "word", "term_count", "score")
