"""Approximate word statistics from fixed-size sketches, which avoid shuffling the whole vocabulary."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.tokens import explode_tokens

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
HLL_REGISTER_BITS = 15

# Per-task sketches are first merged into this many buckets, so that no single task receives all of them.
NUM_MERGE_BUCKETS = 256


def estimate_vocabulary_growth(documents: DataFrame, period: str) -> DataFrame:
    """Return exact `n_tokens` and estimated `distinct_words` and `cumulative_words` for each period.

    The cumulative union sorts one sketch per period in a single task, so `period` must be low-cardinality, e.g. year.
    """
    occurrences = documents.select(
        period, _merge_bucket(), F.explode_outer("tokens").alias("word")
    )
    buckets = occurrences.groupBy(period, "lane").agg(
        F.count("word").alias("n_tokens"),
        F.hll_sketch_agg("word", HLL_REGISTER_BITS).alias("sketch"),
    )
    merged = buckets.groupBy(period).agg(
        F.sum("n_tokens").alias("n_tokens"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(period))
    return merged.select(
        period,
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_words"),
    )


def estimate_frequent_words(documents: DataFrame, min_share: float) -> DataFrame:
    """Return (word, estimated_count, total_tokens) for every word with at least `min_share` of the tokens.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the tokens. With 14 / min_share
    counters that is a quarter of `min_share`, so no word below half of `min_share` is reported.
    """
    n_counters = F.lit(math.ceil(14 / min_share))
    max_words = F.lit(math.ceil(2 / min_share))
    buckets = (
        explode_tokens(documents.select(_merge_bucket(), "tokens"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("n_tokens"),
            F.call_function("approx_top_k_accumulate", F.col("word"), n_counters).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that input with no tokens yields no row. A global aggregate would yield an empty sketch.
    merged = buckets.groupBy(F.col("lane").isNull()).agg(
        F.sum("n_tokens").alias("total_tokens"),
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_words)
    )
    words = merged.select(estimates.alias("word", "estimated_count"), "total_tokens")
    return words.filter(
        F.col("estimated_count") >= 0.75 * min_share * F.col("total_tokens")
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % NUM_MERGE_BUCKETS).alias("lane")
