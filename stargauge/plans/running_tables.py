"""Merge-on-read tables maintained by streaming and incremental jobs.

Any application can open a table by its path and call `read()`, even while a job is writing to it.
"""

from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.versions import VERSION_SCHEMA, replace_versions
from stargauge.runtime.arrays import to_struct_type
from stargauge.runtime.summation import SUMS_SCHEMA, merge_sums
from stargauge.sources.batch_tables import RunningTable
from stargauge.sources.schemas import SCHEMAS


def running_frequencies(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of document counts per hash bucket. The row with a null bucket holds the total document count."""
    return RunningTable(spark, path, SCHEMAS["document_frequencies"], _merge_totals)


def daily_errors(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of rated event counts and summed squared errors per posting date."""
    return RunningTable(
        spark,
        path,
        "posted_day date, n_events bigint, squared_error double",
        _merge_totals,
    )


def product_totals(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of review counts and prediction sums per product and rating. Edits can reduce them to 0."""
    schema = "product_id string, label double, n_reviews bigint, prediction_sum double"
    return RunningTable(spark, path, schema, partial(_merge_totals, n_keys=2))


def unknown_words(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of counts and first-seen dates for out-of-vocabulary words (those with no vector)."""
    return RunningTable(
        spark,
        path,
        "word string, n_tokens bigint, n_events bigint, first_day date",
        _merge_word_counts,
    )


def daily_moments(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of daily moments of rated events, where `group` is the number of days since the Unix epoch."""
    return RunningTable(
        spark,
        path,
        SUMS_SCHEMA,
        lambda moments, changes: merge_sums(moments.unionByName(changes)),
    )


def review_histograms(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of each review's latest label and cluster shares, both null if an edit left no clustered words."""
    schema = to_struct_type(f"{VERSION_SCHEMA}, label double, n_known int").add(
        "features", VectorUDT()
    )
    return RunningTable(spark, path, schema, replace_versions)


def applied_edits(spark: SparkSession, path: str) -> RunningTable:
    """Open the table of hash buckets for the latest version of each edited review."""
    return RunningTable(
        spark, path, f"{VERSION_SCHEMA}, buckets array<int>", replace_versions
    )


def _merge_totals(totals: DataFrame, changes: DataFrame, n_keys: int = 1) -> DataFrame:
    key_columns = totals.columns[:n_keys]
    value_columns = totals.columns[n_keys:]
    return (
        totals.unionByName(changes)
        .groupBy(key_columns)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )


def _merge_word_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    sum_exprs = F.sum("n_tokens").alias("n_tokens"), F.sum("n_events").alias("n_events")
    return (
        counts.unionByName(changes)
        .groupBy("word")
        .agg(*sum_exprs, F.min("first_day").alias("first_day"))
    )
