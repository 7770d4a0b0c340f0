"""Schemas and readers for the input tables of the training-data jobs."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.runtime.sizing import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def location(folder: str, name: str) -> str:
    """Return the Parquet path of a table in a data folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and validate that it has the columns listed in `SCHEMAS`. Column types may be wider."""
    table = spark.read.parquet(location(folder, name))
    expected = {column.split()[0] for column in SCHEMAS[name].split(",")}
    if missing := expected - set(table.columns):
        raise ValueError(
            f"The table '{name}' lacks the columns {sorted(missing)}; it should be ({SCHEMAS[name]})."
        )
    return table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, partitioned to use every core."""
    return spread(read_table(spark, folder, "documents"), "doc_id")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the web pages table, partitioned to use every core."""
    return spread(read_table(spark, folder, "pages"), "page_id")
