"""Read, parse and write review exports in JSON Lines format."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stargauge.functions.strict_json import parse_number, parse_object
from stargauge.functions.text import is_blank
from stargauge.runtime.arrays import counts_to_offsets
from stargauge.runtime.scratch import materialize_table
from stargauge.runtime.sizing import fits_broadcast
from stargauge.sources import files

# JSON fields read from each exported review.
REVIEW_JSON_FIELDS = ["overall", "reviewText", "reviewTime", "productID"]

# Readers strip a byte order mark (BOM) at the start of a file. To preserve it, a line that starts with optional
# spaces and a BOM is escaped with an extra leading space on write and unescaped on read.
BOM_LOOKAHEAD = "(?= *\ufeff)"

RECORD = "record"
BLANK = "blank"
MALFORMED = "malformed"


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write (line_id, file_name, raw_line) rows as JSON Lines files.

    Output is partitioned by `file_name`, so multiple tasks can write a large file. If the input is range
    partitioned by file name and line ID, sorting the part files by name preserves line order.
    """
    escaped_line = F.regexp_replace("raw_line", rf"\A{BOM_LOOKAHEAD}", " ")
    sorted_df = lines_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", escaped_line.alias("raw_line")
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("file_name").text(folder)


def read_lines(
    spark: SparkSession,
    location: str,
    reader: DataFrameReader | DataStreamReader | None = None,
    *extra_cols: Column,
) -> DataFrame:
    """Read (file_name, raw_line) rows plus any `extra_cols`. Pass a stream reader to ingest files as they arrive.

    The location may be a file, a folder, a glob pattern, a `write_lines` output, or a folder of such
    outputs named `batch=N`.
    """
    reader = reader or spark.read
    line = F.col("value")
    is_batched = files.has_glob_match(spark, f"{location}/batch=*")
    if is_batched or files.has_glob_match(spark, f"{location}/file_name=*"):
        lines_df = reader.schema(
            f"value string, {'batch int, ' * is_batched}file_name string"
        ).text(location)
        # Partition paths do not distinguish an empty string from null.
        file_name = F.ifnull("file_name", F.lit(""))
        line = F.regexp_replace(line, rf"\A {BOM_LOOKAHEAD}", "")
    else:
        lines_df = reader.schema("value string").text(location)
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    return lines_df.select(
        file_name.alias("file_name"), line.alias("raw_line"), *extra_cols
    )


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with a 1-based `line_number` per file and a sequential `line_id` across all files.

    Neither depends on how the files are split for reading. To avoid sorting or shuffling the lines, they are
    counted per split, and only those counts are collected to the driver.
    """
    split = F.struct(
        F.length("_metadata.file_path").alias("size"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    row_id = F.monotonically_increasing_id().alias("row")
    lines_df = materialize_table(
        read_lines(spark, location, None, split.alias("split"), row_id)
    )
    counts_df = lines_df.groupBy("file_name", "split").agg(
        F.min("row").alias("first"), F.count("*").alias("n_lines")
    )
    splits = counts_df.orderBy("file_name", "split").toArrow()
    offsets = counts_to_offsets(splits["n_lines"].to_numpy())[:-1]
    _, first_splits, file_indices = np.unique(
        splits["file_name"].to_numpy(), return_index=True, return_inverse=True
    )
    offset_cols = {
        "shift": offsets - splits["first"].to_numpy(),
        "file_start": offsets[first_splits][file_indices],
    }
    offsets_df = spark.createDataFrame(
        pa.table({"split": splits["split"], **offset_cols})
    )
    line_id = F.col("row") + F.col("shift")
    joined_df = lines_df.join(
        F.broadcast(offsets_df) if fits_broadcast(offsets_df) else offsets_df, "split"
    )
    line_number = line_id - F.col("file_start") + 1
    return joined_df.select(
        line_id.alias("line_id"),
        "file_name",
        line_number.alias("line_number"),
        "raw_line",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` into typed review columns and add its `kind` (record, blank or malformed)."""
    # Wrapping the record in a generator stops the optimizer from inlining it into later filters and reparsing it.
    parsed_df = lines_df.withColumn(
        "record",
        F.explode(F.array(parse_object(F.col("raw_line"), REVIEW_JSON_FIELDS))),
    )
    record = F.col("record")
    return parsed_df.select(
        *lines_df.columns,
        F.when(record.isNotNull(), RECORD)
        .when(is_blank("raw_line"), BLANK)
        .otherwise(MALFORMED)
        .alias("kind"),
        record["productID"].alias("product_id"),
        parse_number(record["overall"], F.col("raw_line")).alias("overall"),
        record["reviewText"].alias("review_text"),
        record["reviewTime"].alias("review_time"),
    )


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a review record."""
    return parsed_df.filter(F.col("kind") == RECORD)


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that could not be parsed as a review."""
    return parsed_df.filter(F.col("kind") == MALFORMED)
