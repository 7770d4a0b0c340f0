"""Online training of a linear model on the review feed."""

from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import finite_rating
from stargauge.models.linear import dense_weights
from stargauge.models.moments import Moments, moment_sums, moments_size
from stargauge.operators.embeddings import build_embedding_features, get_vector_size
from stargauge.operators.tokens import tokenized
from stargauge.plans.running_tables import daily_moments
from stargauge.plans.steps import read_model_weights
from stargauge.registry import job
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.summation import decode_sums
from stargauge.sources.batch_tables import AppendTable
from stargauge.sources.inputs import Data, read_table
from stargauge.streaming.runner import (
    BATCH_BYTES,
    read_deduplicated_feed,
    run_stream,
    get_stream_outputs,
)

WEIGHTS_SCHEMA = "dim int, weight double, n_days int"


@job
def stream_online_linear(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    step: float = 1.0,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Update the stored embedding model with one gradient step per day on which rated reviews were received.

    A late event changes its day's step and all later ones, so `daily_moments` stores per-day moments from which
    the steps are replayed without rereading any reviews. `weights` stores the model after each micro-batch.
    """
    outputs = get_stream_outputs(spark, output, "stream_online_linear")
    moments_table = daily_moments(spark, outputs.path("daily_moments"))
    weights_table = AppendTable(spark, outputs.path("weights"), WEIGHTS_SCHEMA)
    vectors_df = read_table(spark, data, "word_vectors")
    initial_weights = dense_weights(
        read_model_weights(spark, data, "embedding"), get_vector_size(vectors_df)
    )

    def train_batch(events_df: DataFrame, batch_id: int) -> None:
        day = F.unix_date(F.col("received_at").cast("date"))
        rated_df = events_df.withColumns(
            {"label": finite_rating(F.col("overall")), "day": day}
        ).dropna(subset="label")
        features_df = build_embedding_features(
            tokenized(rated_df, "event_id", "day", "label"), vectors_df
        )
        moments_table.commit(
            batch_id, moment_sums(features_df, F.col("day"), len(initial_weights))
        )
        weights_table.commit(
            batch_id,
            _apply_daily_gradients(initial_weights, moments_table.read(), step),
        )

    stream_df = read_deduplicated_feed(
        spark, data, batch_bytes, "overall", "review_text", "received_at"
    )
    run_stream(stream_df, train_batch, outputs, interval)
    latest_ids = weights_table.batches()[-1:]
    return (
        weights_table.read(latest_ids)
        if latest_ids
        else _apply_daily_gradients(initial_weights, moments_table.read(), step)
    )


def _apply_daily_gradients(
    weights: np.ndarray, moments_df: DataFrame, step: float
) -> DataFrame:
    """Apply day t's gradient with learning rate step / sqrt(t), fetching days incrementally in date order."""
    n_features, n_days = len(weights), 0
    blocks = moments_df.orderBy("group").toLocalIterator()
    for n_days, (day, day_blocks) in enumerate(groupby(blocks, itemgetter("group")), 1):
        moments = Moments.from_sums(
            decode_sums(day_blocks, moments_size(n_features))[day], n_features
        )
        weights = weights + step / np.sqrt(n_days) * (
            moments.target - moments.multiply(weights)
        )
    rows = [(dim, weight, n_days) for dim, weight in enumerate(weights)]
    return create_small_dataframe(moments_df.sparkSession, rows, WEIGHTS_SCHEMA)
