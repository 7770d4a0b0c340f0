"""Streaming ingestion of review export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import UNASSIGNED, TRAIN, VALIDATION
from stargauge.plans.ingest import parse_typed_lines
from stargauge.registry import job
from stargauge.settings import CUTOFF_YEAR
from stargauge.sources import files
from stargauge.sources.batch_tables import COMMIT_MARKER, AppendTable
from stargauge.sources.inputs import Data, Inputs, read_table
from stargauge.sources.json_lines import malformed, read_lines, records, write_lines
from stargauge.sources.outputs import Outputs
from stargauge.streaming.runner import BATCH_BYTES, run_stream, get_stream_outputs

TYPED_SCHEMA = "file_name string, overall double, review_text string, review_time string, review_year int, split string"
QUARANTINE_SCHEMA = "file_name string, raw_line string"
REJECTED = "rejected"


@job
def stream_ingest_review_json(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Ingest JSON Lines files as they arrive and return per-file counts of reviews by split and of rejected lines.

    Appends reviews to `typed_reviews`, partitioned by batch and split, and malformed lines to `quarantine`.
    """
    outputs = get_stream_outputs(spark, output, "stream_ingest_review_json")
    reviews_table = AppendTable(
        spark, outputs.path("typed_reviews"), TYPED_SCHEMA, partition_by=["split"]
    )
    quarantine_table = AppendTable(spark, outputs.path("quarantine"), QUARANTINE_SCHEMA)

    def append_batch(parsed_df: DataFrame, batch_id: int) -> None:
        reviews_table.commit(batch_id, records(parsed_df))
        quarantine_table.commit(batch_id, malformed(parsed_df))

    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    stream_df = read_lines(
        spark, _prepare_landing_folder(outputs, Inputs.of(data)), reader
    )
    run_stream(
        parse_typed_lines(stream_df, cutoff_year), append_batch, outputs, interval
    )

    outcomes_df = (
        reviews_table.read()
        .select("file_name", "split")
        .union(quarantine_table.read().select("file_name", F.lit(REJECTED)))
    )
    counts = (
        F.count_if(F.col("split") == name).alias(f"n_{name}")
        for name in (TRAIN, VALIDATION, UNASSIGNED, REJECTED)
    )
    return outcomes_df.groupBy("file_name").agg(*counts)


def _prepare_landing_folder(outputs: Outputs, inputs: Inputs) -> str:
    """Return the stream's source folder. Table input is exported there as files, each `line_id` in exactly one batch.

    A batch's line IDs are committed before its files are written, and the stream starts only when all files are
    complete, so no file that the stream has seen is ever overwritten.
    """
    if "review_lines" in inputs.json_lines:
        return inputs.location("review_lines")
    spark = outputs.spark
    folder = outputs.path("line_batches")
    lines_df = read_table(spark, inputs, "review_lines")
    line_ids_table = AppendTable(spark, outputs.path("landed_lines"), "line_id bigint")

    def export_batch(batch_id: int) -> None:
        marker_path = f"{folder}/batch={batch_id}/{COMMIT_MARKER}"
        if not files.is_file(spark, marker_path):
            write_lines(
                lines_df.join(line_ids_table.read([batch_id]), "line_id", "left_semi"),
                f"{folder}/batch={batch_id}",
            )
            files.write_bytes(spark, marker_path, b"")

    n_batches = len(line_ids_table.batches())
    if n_batches:
        export_batch(n_batches - 1)
    line_ids_table.commit(
        n_batches, lines_df.join(line_ids_table.read(), "line_id", "left_anti")
    )
    export_batch(n_batches)
    return folder
