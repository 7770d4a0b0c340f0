"""Salted joins that attach group aggregates to their rows without sending a hot key to a single task.

    salted_df = add_salt(df, "row_id")
    aggregates = salted_df.groupBy("key").agg(F.count("*").alias("size"), collect_salts())
    join_salted(salted_df, aggregates, ["key"])

Each aggregate row is replicated only for the salts its group uses, so small groups cost nothing extra.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group's salts are stored as a bitmask in one positive bigint.
NUM_SALTS = 63


def add_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a `salt` column by hashing `hash_cols`, which should vary within a group."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), F.lit(NUM_SALTS)).cast("int")
    )


def collect_salts() -> Column:
    """Aggregate a group's salts into the `salts` bitmask required by `join_salted`."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def join_salted(
    salted_df: DataFrame,
    aggregates: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to a table with one row per key.

    Both sides are reshuffled, which lets adaptive query execution split any partitions that are still too large.
    """
    single_salt = F.array(F.bit_count(F.col("salts") - 1))
    candidates = F.when(F.bit_count("salts") == 1, single_salt).otherwise(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    )
    replicated = aggregates.withColumn("salt", F.explode(candidates)).filter(
        F.getbit("salts", "salt") == 1
    )
    return salted_df.join(replicated.drop("salts"), [*join_keys, "salt"], how).drop(
        "salt"
    )
