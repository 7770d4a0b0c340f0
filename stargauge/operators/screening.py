"""Per-feature statistics for sparse vectors, treating absent entries as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.labels import TRAIN, VALIDATION
from stargauge.functions.vectors import vector_indices, vector_values
from stargauge.runtime.scratch import checkpoint_table


def compute_label_correlations(examples: DataFrame) -> DataFrame:
    """Return (feature_index, n_rows, mean, correlation) with each feature's Pearson correlation with `label`.

    The correlation is null if the feature or the label is constant.
    Only stored entries are aggregated. Their moments are then adjusted for the implicit zeros.
    """
    stats, overall = _aggregate_per_feature(
        examples,
        F.count("*").alias("n_rows"),
        F.avg("value").alias("stored_mean"),
        _variance("value").alias("stored_variance"),
        F.covar_pop("value", "label").alias("stored_covariance"),
        F.avg("label").alias("label_mean"),
        _variance("label").alias("label_variance"),
    )
    density = F.col("n_rows") / overall["n_rows"]
    stored_mean = F.col("stored_mean")
    variance = density * (F.col("stored_variance") + (1 - density) * stored_mean**2)
    covariance = density * (
        F.col("stored_covariance")
        + stored_mean * (F.col("label_mean") - overall["label_mean"])
    )
    correlation = F.try_divide(covariance, F.sqrt(variance * overall["label_variance"]))
    return stats.select(
        "feature_index",
        "n_rows",
        (density * stored_mean).alias("mean"),
        correlation.alias("correlation"),
    )


def compute_split_means(examples: DataFrame) -> DataFrame:
    """Return (feature_index, train, validation): each feature's mean per split, or null for an empty split."""
    splits = TRAIN, VALIDATION
    sums = (
        F.sum(F.when(F.col("split") == split, F.col("value")).otherwise(0.0)).alias(
            split
        )
        for split in splits
    )
    stats, overall = _aggregate_per_feature(examples, *sums)
    return stats.select(
        "feature_index",
        *(F.try_divide(split, overall[split]).alias(split) for split in splits)
    )


def _aggregate_per_feature(
    examples: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Column]:
    """Aggregate each feature's stored entries and, in the same pass, all rows with `value` set to 1."""
    entries = F.arrays_zip(
        F.array_append(vector_indices("features"), F.lit(None)),
        F.array_append(vector_values("features"), 1.0),
    )
    exploded = examples.select("*", F.inline(entries).alias("feature_index", "value"))
    totals = checkpoint_table(exploded.groupBy("feature_index").agg(*aggregates))
    is_grand_total = F.col("feature_index").isNull()
    return (
        totals.filter(~is_grand_total),
        totals.filter(is_grand_total).select(F.struct("*")).scalar(),
    )


def _variance(col_name: str) -> Column:
    """Return a population variance aggregate that is exactly 0 for a constant column."""
    return F.when(F.min(col_name) == F.max(col_name), 0.0).otherwise(
        F.var_pop(col_name)
    )
