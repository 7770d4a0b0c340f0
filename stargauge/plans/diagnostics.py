"""Jobs for evaluation, error analysis and interpretation of the stored models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.errors import error, mse, rmse
from stargauge.functions.labels import VALIDATION
from stargauge.functions.vectors import rounded_sort_key
from stargauge.models.forest import rmse_by_tree_count
from stargauge.models.linear import predict_from_words
from stargauge.operators.holdout import filter_validation
from stargauge.operators.ranking import get_top_k, get_top_k_per_group
from stargauge.operators.tfidf import document_frequencies, term_counts, with_bucket
from stargauge.operators.tokens import drop_stop_words
from stargauge.operators.vocabulary import distinct_words
from stargauge.plans.scoring import tfidf_predictions
from stargauge.plans.steps import (
    read_content_documents,
    compute_embedding_word_scores,
    build_histogram_examples,
    compute_histogram_word_scores,
    read_train_and_validation_documents,
    read_model_weights,
    read_review_documents,
    read_forest,
)
from stargauge.registry import job
from stargauge.runtime.scratch import checkpoint_table, materialize_table
from stargauge.settings import CUTOFF_YEAR, NUM_CLUSTERS
from stargauge.sources.inputs import Data, read_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


@job
def stored_linear_rmse(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compare the three text representations by the validation error of their stored linear models."""
    documents = materialize_table(
        read_review_documents(spark, data, "split", "label", cutoff_year=cutoff_year)
    )
    predictions = {
        "tfidf": tfidf_predictions(
            spark,
            data,
            drop_stop_words(documents, read_table(spark, data, "stop_words")),
        ),
        "embedding": predict_from_words(
            documents, compute_embedding_word_scores(spark, data)
        ),
        "histogram": predict_from_words(
            documents, compute_histogram_word_scores(spark, data)
        ),
    }
    metrics = (
        F.count("*").alias("n_validation"),
        mse().alias("mse"),
        rmse().alias("rmse"),
    )
    return reduce(
        DataFrame.union,
        (
            filter_validation(df).agg(F.lit(name).alias("model_name"), *metrics)
            for name, df in predictions.items()
        ),
    )


@job
def forest_rmse_by_tree_count(
    spark: SparkSession,
    data: Data,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Compute the stored forest's validation RMSE at each tree count, to help choose the number of trees."""
    validation = build_histogram_examples(
        spark, data, cutoff_year, num_clusters, split=VALIDATION
    )
    return rmse_by_tree_count(validation, read_forest(spark, data), num_clusters)


@job
def error_by_year_and_rating(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate the stored histogram model's error by year and true rating, to identify bias."""
    documents = read_train_and_validation_documents(
        spark, data, CUTOFF_YEAR, "review_year"
    ).drop("split")
    return (
        predict_from_words(documents, compute_histogram_word_scores(spark, data))
        .groupBy("review_year", F.col("label").alias("overall"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg(error()).alias("mean_error"),
            rmse().alias("rmse"),
        )
    )


@job
def worst_predictions_per_product(
    spark: SparkSession, data: Data, *, top: int = 3
) -> DataFrame:
    """Find each product's reviews with the largest absolute prediction error under the stored embedding model."""
    documents = read_review_documents(spark, data, "product_id", "label").dropna(
        subset=["product_id", "label"]
    )
    predictions = predict_from_words(
        documents, compute_embedding_word_scores(spark, data)
    )
    largest_errors = get_top_k_per_group(
        predictions, "product_id", rounded_sort_key(F.abs(error())), "review_id", top
    )
    return largest_errors.select(
        "product_id", "rank", "review_id", F.col("label").alias("overall"), "prediction"
    )


@job
def approx_error_quantiles(
    spark: SparkSession,
    data: Data,
    *,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Estimate the median and tail quantiles of the stored embedding model's absolute error, to complement RMSE."""
    predictions = predict_from_words(
        read_train_and_validation_documents(spark, data, cutoff_year),
        compute_embedding_word_scores(spark, data),
    )
    levels = F.lit(list(quantiles))
    split_stats = predictions.groupBy("split").agg(
        F.count("*").alias("n_reviews"),
        F.percentile_approx(F.abs(error()), levels, QUANTILE_ACCURACY).alias("errors"),
    )
    exploded = split_stats.select(
        "split",
        "n_reviews",
        F.inline(F.arrays_zip(levels, "errors")).alias("quantile", "abs_error"),
    )
    return exploded.select("split", "quantile", "n_reviews", "abs_error")


@job
def linear_model_top_words(
    spark: SparkSession, data: Data, *, top: int = 40
) -> DataFrame:
    """List the review words in the stored TF-IDF model's highest- and lowest-weighted hash buckets."""
    documents = read_content_documents(spark, data)
    weights = read_model_weights(spark, data, "tfidf").withColumnRenamed(
        "feature_index", "bucket"
    )
    bucket_weights = checkpoint_table(
        document_frequencies(term_counts(documents)).join(weights, "bucket")
    )
    highest = get_top_k(bucket_weights, F.col("weight"), "bucket", top).withColumn(
        "direction", F.lit("highest")
    )
    lowest = get_top_k(bucket_weights, -F.col("weight"), "bucket", top).withColumn(
        "direction", F.lit("lowest")
    )
    return (
        with_bucket(distinct_words(documents))
        .join(F.broadcast(highest.union(lowest)), "bucket")
        .groupBy("direction", "rank", "bucket", "weight", "doc_freq")
        .agg(F.array_join(F.sort_array(F.collect_list("word")), " ").alias("words"))
        .select("direction", "rank", "bucket", "weight", "words", "doc_freq")
    )
