"""Jobs that build and screen word-cluster histogram features. Reviews with no clustered words are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import TRAIN
from stargauge.operators.features import explode_features
from stargauge.operators.histograms import (
    compute_cluster_shares,
    format_histogram,
    token_count,
)
from stargauge.operators.screening import (
    compute_label_correlations,
    compute_split_means,
)
from stargauge.plans.steps import build_histogram_examples, read_review_documents
from stargauge.registry import job
from stargauge.settings import CUTOFF_YEAR, NUM_CLUSTERS
from stargauge.sources.inputs import Data, read_table
from stargauge.sources.outputs import Outputs


@job
def review_cluster_histograms(
    spark: SparkSession, data: Data, *, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each review's token count per cluster, and that count as a share of the review's clustered tokens."""
    shares = compute_cluster_shares(
        read_review_documents(spark, data),
        read_table(spark, data, "word_clusters"),
        num_clusters,
    )
    exploded = explode_features(shares, "cluster_index", "share")
    return exploded.select(
        "review_id",
        "cluster_index",
        token_count(F.col("share")).alias("token_count"),
        "share",
    )


@job
def histogram_feature_splits(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Store labelled cluster shares as training and validation sets, and return the stored histograms.

    Writes `histogram_sets`, partitioned by split.
    """
    examples = build_histogram_examples(spark, data, cutoff_year, num_clusters)
    stored = Outputs(spark, output).write(
        "histogram_sets", examples, partition_by=["split"]
    )
    return stored.select(
        "review_id", "split", "label", "n_known", format_histogram().alias("histogram")
    )


@job
def cluster_rating_correlation(
    spark: SparkSession,
    data: Data,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Correlate each cluster's share with the rating over the training reviews."""
    train = build_histogram_examples(
        spark, data, cutoff_year, num_clusters, split=TRAIN
    )
    return compute_label_correlations(train).toDF(
        "cluster_index", "n_reviews", "mean_share", "correlation"
    )


@job
def cluster_share_drift(
    spark: SparkSession,
    data: Data,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Measure the drift in each cluster's mean share between the training and validation years."""
    means = compute_split_means(
        build_histogram_examples(spark, data, cutoff_year, num_clusters)
    )
    shares = means.toDF("cluster_index", "train_share", "validation_share")
    return shares.withColumn(
        "share_change", F.col("validation_share") - F.col("train_share")
    )
