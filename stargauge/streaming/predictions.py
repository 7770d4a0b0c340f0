"""Streaming inference on the review feed and model monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.errors import error
from stargauge.functions.labels import finite_rating
from stargauge.models.forest import predict_forest
from stargauge.models.linear import predict_from_words
from stargauge.operators.histograms import compute_cluster_shares
from stargauge.operators.tokens import tokenized
from stargauge.plans.running_tables import daily_errors
from stargauge.plans.steps import compute_histogram_word_scores, read_forest
from stargauge.registry import job
from stargauge.settings import NUM_CLUSTERS
from stargauge.sources.batch_tables import AppendTable
from stargauge.sources.inputs import Data, read_table
from stargauge.streaming.runner import (
    BATCH_BYTES,
    read_deduplicated_feed,
    run_stream,
    get_stream_outputs,
)

PREDICTIONS_SCHEMA = "event_id bigint, review_id bigint, prediction double"


@job
def stream_score_reviews(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_clusters: int = NUM_CLUSTERS,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming review version with the stored forest and append it to `predictions` exactly once."""
    outputs = get_stream_outputs(spark, output, "stream_score_reviews")
    predictions_table = AppendTable(
        spark, outputs.path("predictions"), PREDICTIONS_SCHEMA
    )
    word_clusters_df = read_table(spark, data, "word_clusters")
    forest = read_forest(spark, data)

    def score_batch(events_df: DataFrame, batch_id: int) -> None:
        shares_df = compute_cluster_shares(
            tokenized(events_df, "event_id", "review_id"),
            word_clusters_df,
            num_clusters,
        )
        predictions_table.commit(
            batch_id, predict_forest(shares_df, forest, num_clusters)
        )

    run_stream(
        read_deduplicated_feed(spark, data, batch_bytes, "review_id", "review_text"),
        score_batch,
        outputs,
        interval,
    )
    return predictions_table.read()


@job
def stream_daily_rmse(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    max_delay_hours: int = 168,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Track the stored histogram model's RMSE by posting date, keeping running totals in `daily_errors`.

    A late event updates its day unless it was received more than `max_delay_hours` after it was posted. Lateness
    is based on the event's own timestamps rather than a watermark, so results do not depend on arrival order.
    """
    outputs = get_stream_outputs(spark, output, "stream_daily_rmse")
    errors_table = daily_errors(spark, outputs.path("daily_errors"))
    word_scores = compute_histogram_word_scores(spark, data)
    is_within_max_delay = F.col("received_at") <= F.col(
        "posted_at"
    ) + F.make_dt_interval(hours=F.lit(max_delay_hours))

    def evaluate_batch(events_df: DataFrame, batch_id: int) -> None:
        rated_df = _with_label(events_df).filter(
            is_within_max_delay & F.col("label").isNotNull()
        )
        predictions_df = predict_from_words(
            tokenized(rated_df, "event_id", "posted_at", "label"), word_scores
        )
        by_day = predictions_df.groupBy(
            F.col("posted_at").cast("date").alias("posted_day")
        )
        errors_table.commit(
            batch_id,
            by_day.agg(
                F.count("*").alias("n_events"),
                F.sum(error() ** 2).alias("squared_error"),
            ),
        )

    stream_df = read_deduplicated_feed(
        spark, data, batch_bytes, "overall", "review_text", "posted_at", "received_at"
    )
    run_stream(stream_df, evaluate_batch, outputs, interval)
    rmse = F.sqrt(F.col("squared_error") / F.col("n_events"))
    return errors_table.read().select("posted_day", "n_events", rmse.alias("rmse"))


def _with_label(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn("label", finite_rating(F.col("overall")))
