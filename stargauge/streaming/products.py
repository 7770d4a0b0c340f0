"""Streaming rating aggregates per product, computed over the latest version of each review."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, StructField

from stargauge.functions.labels import finite_rating
from stargauge.models.linear import predict_from_words
from stargauge.operators.lookup import summarise_known_words
from stargauge.operators.tokens import tokenized
from stargauge.plans.running_tables import product_totals
from stargauge.plans.steps import compute_embedding_word_scores
from stargauge.registry import job
from stargauge.runtime.arrays import counts_to_offsets
from stargauge.runtime.sizing import fits_broadcast
from stargauge.sources.inputs import Data
from stargauge.streaming.runner import (
    BATCH_BYTES,
    read_raw_feed,
    run_stream,
    get_stream_outputs,
)

# The fields that a review version contributes to its product's aggregates. Stored in state as opaque JSON.
CONTENT_TYPE = "struct<product_id: string, label: double, prediction: double, tokens: array<string>>"
STATE_SCHEMA = "review_ids array<bigint>, posted array<bigint>, event_ids array<bigint>, contents array<string>"
CHANGE_SCHEMA = "event_id bigint, content string, sign int"
NULL_POSTED_AT = -(1 << 63)

# Reviews whose ids differ only in this many low bits share a state key, and therefore a single Python call.
SHARED_ID_BITS = 8


@job
def stream_product_ratings(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each product's mean actual and predicted rating, using the latest version of each review.

    The latest versions are stored in streaming state, keyed by small ranges of review ids, so a micro-batch only
    accesses the ranges of its own reviews and redelivered events have no effect. An edit retracts the previous version
    from `product_totals`. That table stores a count per rating value instead of a sum, so retractions are exact
    regardless of the rating's magnitude.
    """
    outputs = get_stream_outputs(spark, output, "stream_product_ratings")
    totals = product_totals(spark, outputs.path("product_totals"))
    word_scores = compute_embedding_word_scores(spark, data)
    events = read_raw_feed(spark, data, batch_bytes).withColumn(
        "label", finite_rating(F.col("overall"))
    )
    documents = tokenized(
        events, "review_id", "posted_at", "event_id", "product_id", "label"
    )

    def update_totals(changes: DataFrame, batch_id: int) -> None:
        totals.commit(batch_id, _aggregate_product_changes(changes, word_scores))

    run_stream(
        _build_changelog_stream(_score_before_shuffle(documents, word_scores)),
        update_totals,
        outputs,
        interval,
    )
    n_rated = F.sum(F.when(F.col("label").isNotNull(), F.col("n_reviews")))
    by_product = totals.read().where(F.col("n_reviews") > 0).groupBy("product_id")
    return by_product.agg(
        F.sum("n_reviews").alias("n_reviews"),
        (F.sum("prediction_sum") / F.sum("n_reviews")).alias("mean_prediction"),
        (F.sum(F.col("label") * F.col("n_reviews")) / n_rated).alias("mean_rating"),
    )


def _score_before_shuffle(documents: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Replace the tokens with a `prediction` before the shuffle, if `word_scores` is small enough to broadcast.

    Otherwise scoring requires a join and an aggregation, which the stream can only run after its stateful operator.
    """
    if not fits_broadcast(word_scores):
        return documents.withColumn("prediction", F.lit(None).cast("double"))
    # A version with no known words must still supersede older ones. Pad with a zero-score empty token to retain it.
    padding = pa.table({"word": [""], "score": [0.0]})
    lookup = pa.concat_tables(
        [word_scores.toArrow(), padding], promote_options="default"
    )
    padded = documents.withColumn("tokens", F.array_append("tokens", ""))
    output_field = StructField("prediction", DoubleType())
    scored = summarise_known_words(
        padded, lookup["word"], lookup["score"].to_numpy(), _mean_scores, output_field
    )
    return scored.withColumn("tokens", F.lit(None).cast("array<string>"))


def _mean_scores(
    scores: np.ndarray, found: np.ndarray, n_padded: np.ndarray
) -> pa.Array:
    sums = np.add.reduceat(scores[found], counts_to_offsets(n_padded)[:-1])
    return pa.array(sums / np.maximum(n_padded - 1, 1), mask=n_padded == 1)


def _build_changelog_stream(documents: DataFrame) -> DataFrame:
    """Emit each new latest version of a review with `sign` 1, and retract the previous version with `sign` -1."""
    posted = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', posted_at)")
    content = F.to_json(F.struct("product_id", "label", "prediction", "tokens"))
    versions = documents.select(
        "review_id",
        F.ifnull(posted, F.lit(NULL_POSTED_AT)).alias("posted"),
        "event_id",
        content.alias("content"),
    )
    deduplicated = versions.mapInArrow(_deduplicate_locally, versions.schema)
    grouped = deduplicated.withColumn(
        "id_range", F.shiftright("review_id", SHARED_ID_BITS)
    ).groupBy("id_range")
    no_timeout = GroupStateTimeout.NoTimeout
    changes = grouped.applyInPandasWithState(
        _update_version_state, CHANGE_SCHEMA, STATE_SCHEMA, "append", no_timeout
    )
    return changes.withColumn("content", F.from_json("content", CONTENT_TYPE)).select(
        "event_id", "sign", "content.*"
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest version of each review within each Arrow batch.

    Stateful operators have no partial aggregation, so this reduces skew from heavily edited reviews before the shuffle.
    """
    for batch in batches:
        latest_first = batch.sort_by(
            [("posted", "descending"), ("event_id", "descending")]
        )
        yield latest_first.take(
            np.unique(latest_first["review_id"].to_numpy(), return_index=True)[1]
        )


def _update_version_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = (
        {review_id: tuple(version) for review_id, *version in zip(*state.get)}
        if state.exists
        else {}
    )
    updates = {}
    for frame in frames:
        for review_id, posted, event_id, content, _ in frame.to_numpy().tolist():
            latest = updates.get(review_id) or previous.get(review_id)
            if latest is None or (posted, event_id) > latest[:2]:
                updates[review_id] = posted, event_id, content
    if updates:
        merged = previous | updates
        state.update((list(merged), *map(list, zip(*merged.values()))))
        changes = [(*version[1:], 1) for version in updates.values()]
        changes += [
            (*previous[review_id][1:], -1)
            for review_id in updates
            if review_id in previous
        ]
        yield pd.DataFrame(
            changes, columns=["event_id", "content", "sign"], dtype=object
        )


def _aggregate_product_changes(changes: DataFrame, word_scores: DataFrame) -> DataFrame:
    scored = changes.where(F.col("prediction").isNotNull()).drop("tokens")
    unscored = changes.where(F.col("tokens").isNotNull()).drop("prediction")
    if not unscored.isEmpty():
        scored = scored.unionByName(
            predict_from_words(unscored, word_scores).drop("n_known")
        )
    grouped = scored.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", "label"
    )
    prediction_sum = F.sum(F.col("sign") * F.col("prediction"))
    return grouped.agg(
        F.sum("sign").alias("n_reviews"), prediction_sum.alias("prediction_sum")
    )
