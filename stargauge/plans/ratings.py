"""Jobs for the temporal holdout split, rating profiles and baselines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import TRAIN, VALIDATION
from stargauge.operators.holdout import (
    filter_train_and_validation,
    filter_train,
    with_split,
)
from stargauge.operators.tokens import explode_tokens
from stargauge.plans.steps import (
    read_content_documents,
    read_train_and_validation_documents,
)
from stargauge.registry import job
from stargauge.settings import CUTOFF_YEAR
from stargauge.sources.inputs import Data, read_table


@job
def temporal_split(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return each review's year, label and split (train, validation or neither)."""
    return _read_reviews_with_split(spark, data, cutoff_year).select(
        "review_id", "review_year", "label", "split"
    )


@job
def split_rating_profile(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute the review count, share of the split and mean token count per split, year and rating."""
    rating_stats = (
        read_train_and_validation_documents(spark, data, cutoff_year, "review_year")
        .groupBy("review_year", F.col("label").alias("overall"), "split")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg(F.size("tokens")).alias("mean_tokens"),
        )
    )
    split_sizes = (
        filter_train_and_validation(_read_reviews_with_split(spark, data, cutoff_year))
        .groupBy("split")
        .agg(F.count("*").alias("split_size"))
    )
    share = (F.col("n_reviews") / F.col("split_size")).alias("share_of_split")
    return rating_stats.join(F.broadcast(split_sizes), "split").select(
        "review_year", "overall", "split", "n_reviews", share, "mean_tokens"
    )


@job
def word_rating_profile(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute the mean rating of training reviews containing each word, and its lift over the overall training mean."""
    documents = filter_train(
        read_content_documents(spark, data, "split", "label", cutoff_year=cutoff_year)
    )
    word_stats = (
        explode_tokens(documents.withColumn("tokens", F.array_distinct("tokens")))
        .groupBy("word")
        .agg(F.count("*").alias("n_reviews"), F.avg("label").alias("mean_rating"))
    )
    return word_stats.withColumn(
        "lift",
        F.col("mean_rating")
        - _mean_train_label(_read_reviews_with_split(spark, data, cutoff_year)),
    )


@job
def baseline_rmse(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute the validation RMSE of baselines that ignore the text, as a benchmark for text models.

    'train_mean' predicts the mean training rating. 'product_mean' uses the product's training mean if available.
    """
    reviews = _read_reviews_with_split(spark, data, cutoff_year)
    train_label, validation_label = (
        F.when(F.col("split") == split, F.col("label")) for split in (TRAIN, VALIDATION)
    )
    # Derive a constant prediction's error from the ratings' mean and variance, to avoid joining reviews to products.
    product_stats = (
        filter_train_and_validation(reviews)
        .groupBy("product_id")
        .agg(
            F.count(train_label).alias("n_train"),
            F.when(F.col("product_id").isNotNull(), F.avg(train_label)).alias(
                "own_mean"
            ),
            F.count(validation_label).alias("n_validation"),
            F.avg(validation_label).alias("mean"),
            F.var_pop(validation_label).alias("variance"),
        )
        .withColumn("train_mean", _mean_train_label(reviews))
        .withColumn("product_mean", F.coalesce("own_mean", "train_mean"))
    )

    def compute_rmse(baseline: str) -> Column:
        squared_error = F.col("n_validation") * (
            F.col("variance") + (F.col("mean") - F.col(baseline)) ** 2
        )
        return F.sqrt(F.try_divide(F.sum(squared_error), F.sum("n_validation"))).alias(
            baseline
        )

    count_columns = ["n_train", "n_validation"]
    baselines = ["train_mean", "product_mean"]
    totals = product_stats.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        *map(compute_rmse, baselines)
    )
    return totals.unpivot(count_columns, baselines, "baseline", "rmse").select(
        "baseline", *count_columns, "rmse"
    )


def _read_reviews_with_split(
    spark: SparkSession, data: Data, cutoff_year: int
) -> DataFrame:
    return with_split(read_table(spark, data, "reviews"), cutoff_year)


def _mean_train_label(reviews: DataFrame) -> Column:
    return filter_train(reviews).agg(F.avg("label")).scalar()
