"""Jobs for raw review exports: ingestion, validation, schema inference and record indexing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.strict_json import member_types
from stargauge.functions.text import is_blank
from stargauge.operators.holdout import with_split
from stargauge.operators.ranking import add_sorted_row_index
from stargauge.registry import job
from stargauge.runtime.scratch import cached
from stargauge.settings import CUTOFF_YEAR
from stargauge.sources.inputs import Data, Inputs, read_table, read_texts
from stargauge.sources.json_lines import (
    BLANK,
    RECORD,
    malformed,
    parse_lines,
    read_lines,
    records,
    write_lines,
)
from stargauge.sources.outputs import Outputs

TYPED_COLUMNS = (
    "file_name",
    "overall",
    "review_text",
    "review_time",
    "review_year",
    "split",
)


def line_files(outputs: Outputs, data: Data, in_order: bool = False) -> str:
    """Return the path to `review_lines` as JSON Lines files, staging table input as files first.

    Staging preserves line order only if `in_order` is set, because that requires a sort.
    """
    inputs = Inputs.of(data)
    if "review_lines" in inputs.json_lines:
        return inputs.location("review_lines")

    def write_line_files() -> None:
        lines = read_texts(outputs.spark, data, "review_lines")
        write_lines(
            lines.repartitionByRange("file_name", "line_id") if in_order else lines,
            outputs.path("line_files"),
        )

    outputs.stage("line_files", write_line_files, [inputs.location("review_lines")])
    return outputs.path("line_files")


def parse_typed_lines(lines: DataFrame, cutoff_year: int) -> DataFrame:
    """Parse lines and assign their split, retaining the raw text only for lines that are not valid records."""
    unparsed_line = F.when(F.col("kind") != RECORD, F.col("raw_line")).alias("raw_line")
    return with_split(parse_lines(lines), cutoff_year).select(
        *TYPED_COLUMNS, "kind", unparsed_line
    )


@job
def ingest_review_json(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Load JSON Lines exports into a typed table, partitioned by split.

    Writes records to `typed_reviews`, and malformed lines with their file names to `quarantine`.
    """
    outputs = Outputs(spark, output)
    with cached(
        parse_typed_lines(read_lines(spark, line_files(outputs, data)), cutoff_year)
    ) as lines:
        outputs.write("quarantine", malformed(lines).select("file_name", "raw_line"))
        return outputs.write(
            "typed_reviews",
            records(lines).select(*TYPED_COLUMNS),
            partition_by=["split"],
        )


@job
def validate_review_lines(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Validate each raw line for training and set its status to the first failed check, or 'ok'.

    The failure statuses are blank, malformed, no_rating, no_year and no_text. Writes `line_statuses`, and
    copies lines that are neither ok nor blank to `quarantine` unchanged.
    """
    outputs = Outputs(spark, output)
    status = (
        F.when(F.col("kind") != RECORD, F.col("kind"))
        .when(F.col("label").isNull(), "no_rating")
        .when(F.col("review_year").isNull(), "no_year")
        .when(F.col("review_text").isNull(), "no_text")
        .otherwise("ok")
    )
    is_rejected = ~F.col("status").isin("ok", BLANK)
    lines = with_split(parse_lines(read_texts(spark, data, "review_lines"))).withColumn(
        "status", status
    )
    rejected_line = F.when(is_rejected, F.col("raw_line")).alias("raw_line")
    with cached(
        lines.select("line_id", "file_name", rejected_line, "status")
    ) as line_statuses:
        outputs.write("quarantine", line_statuses.filter(is_rejected))
        return outputs.write("line_statuses", line_statuses.drop("raw_line"))


@job
def infer_review_schema(spark: SparkSession, data: Data) -> DataFrame:
    """Count records and distinct files per top-level field and JSON type."""
    field_types = read_texts(spark, data, "review_lines").select(
        "file_name", F.inline(member_types(F.col("raw_line")))
    )
    return field_types.groupBy("field_name", "json_type").agg(
        F.count("*").alias("n_records"), F.count_distinct("file_name").alias("n_files")
    )


@job
def number_review_records(spark: SparkSession, data: Data) -> DataFrame:
    """Assign non-blank lines a zero-based index ordered by file name and line id, regardless of storage layout."""
    lines = (
        read_table(spark, data, "review_lines")
        .filter(~is_blank("raw_line"))
        .select("line_id", "file_name")
    )
    return add_sorted_row_index(lines, ["file_name", "line_id"], "record_index")
