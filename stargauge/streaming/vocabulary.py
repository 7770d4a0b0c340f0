"""Streaming word statistics over the review feed. Every event counts as a document, including edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.tfidf import document_frequencies, compute_idf, term_counts
from stargauge.operators.tokens import drop_stop_words, tokenized
from stargauge.operators.vocabulary import count_words_and_texts
from stargauge.plans.running_tables import running_frequencies, unknown_words
from stargauge.registry import job
from stargauge.settings import MIN_WORD_COUNT
from stargauge.sources.inputs import Data, read_table
from stargauge.streaming.runner import (
    BATCH_BYTES,
    read_deduplicated_feed,
    run_stream,
    get_stream_outputs,
)


@job
def stream_document_frequencies(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the counts in `running_frequencies` and return the inverse document frequencies."""
    outputs = get_stream_outputs(spark, output, "stream_document_frequencies")
    table = running_frequencies(spark, outputs.path("running_frequencies"))
    stop_words = read_table(spark, data, "stop_words")

    def update(events: DataFrame, batch_id: int) -> None:
        documents = drop_stop_words(tokenized(events, "event_id"), stop_words)
        table.commit(batch_id, document_frequencies(term_counts(documents)))

    run_stream(
        read_deduplicated_feed(spark, data, batch_bytes, "review_text"),
        update,
        outputs,
        interval,
    )
    return compute_idf(table.read())


@job
def stream_unknown_words(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    min_count: int = MIN_WORD_COUNT,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Track out-of-vocabulary words in `unknown_words` to show when the stored embedding needs retraining."""
    outputs = get_stream_outputs(spark, output, "stream_unknown_words")
    table = unknown_words(spark, outputs.path("unknown_words"))
    known_words = read_table(spark, data, "word_vectors").select("word")

    def update(events: DataFrame, batch_id: int) -> None:
        first_day = F.min("received_at").cast("date").alias("first_day")
        counts = count_words_and_texts(tokenized(events, "received_at"), first_day)
        table.commit(
            batch_id,
            counts.withColumnRenamed("n_texts", "n_events").join(
                known_words, "word", "left_anti"
            ),
        )

    run_stream(
        read_deduplicated_feed(spark, data, batch_bytes, "review_text", "received_at"),
        update,
        outputs,
        interval,
    )
    return table.read().withColumn("trainable", F.col("n_tokens") >= min_count)
