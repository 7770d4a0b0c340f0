"""Helpers for reading the review feed as a stream and running streaming queries in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stargauge.runtime.scratch import cached
from stargauge.runtime.sizing import get_task_slots
from stargauge.sources import files
from stargauge.sources.inputs import Data, Inputs
from stargauge.sources.outputs import Outputs
from stargauge.sources.schemas import SCHEMAS

# Approximate input bytes per micro-batch when processing a backlog.
BATCH_BYTES = 64 << 30

# The state includes every event id seen so far, so use RocksDB to store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchProcessor = Callable[[DataFrame, int], None]


def get_stream_outputs(spark: SparkSession, output: str | None, name: str) -> Outputs:
    """Return `Outputs` for a stream's own subdirectory, since batch ids are only meaningful within one stream."""
    return Outputs(spark, Outputs(spark, output).path(name))


def read_deduplicated_feed(
    spark: SparkSession, data: Data, batch_bytes: int, *columns: str
) -> DataFrame:
    """Stream `event_id` and the given columns from `review_feed`, deduplicated by `event_id`.

    An event can be redelivered at any time, so no watermark is set and late events are never dropped.
    """
    events = read_raw_feed(spark, data, batch_bytes).select("event_id", *columns)
    return events.mapInArrow(_deduplicate_within_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def read_raw_feed(spark: SparkSession, data: Data, batch_bytes: int) -> DataFrame:
    """Read `review_feed` as a stream without deduplicating redelivered events."""
    location = Inputs.of(data).location("review_feed")
    if files.is_file(spark, location):
        # The streaming file source needs a directory or glob, so build a glob that matches only this file.
        folder, separator, name = location.rpartition("/")
        location = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(SCHEMAS["review_feed"])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(location)
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: BatchProcessor,
    outputs: Outputs,
    interval: str | None,
) -> None:
    """Call `process_batch(batch_df, batch_id)` for each micro-batch.

    After an interruption, the last batch is replayed with the same rows.
    """

    def cache_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the batch: state is only committed once all rows are read, which a replay might skip.
            batch_df.count()
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(cache_and_process).trigger(**trigger)
    # The first run permanently sets the number of state partitions, and adaptive query execution cannot adjust it.
    state_partitions = {
        "spark.sql.shuffle.partitions": str(get_task_slots(stream_df.sparkSession))
    }
    with _apply_default_settings(
        stream_df.sparkSession, STATE_SETTINGS | state_partitions
    ):
        query = writer.option("checkpointLocation", outputs.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `event_id`.

    Stateful deduplication has no partial aggregation, so this reduces skew from repeated events before the shuffle.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
