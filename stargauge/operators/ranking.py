"""Top-k selection and consecutive row indexing without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal
from stargauge.runtime.scratch import cached, checkpoint_table

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def get_top_k(df: DataFrame, score: Column, tie_break_col: str, k: int) -> DataFrame:
    """Return the `k` highest-scoring rows with a 1-based `rank`. Null scores rank last."""
    sort_keys = F.coalesce(-score, F.lit(float("inf"))), F.col(tie_break_col)
    top_k = df.orderBy(*sort_keys).limit(k)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct(*df.columns).alias("row")))
    )["row"]
    ranked = top_k.agg(sorted_rows.alias("rows")).select(
        F.posexplode("rows").alias("place", "row")
    )
    return ranked.select((F.col("place") + 1).alias("rank"), "row.*")


def get_top_k_per_group(
    df: DataFrame, group_col: str, score: Column, tie_break_col: str, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, ranked as in `get_top_k`.

    Spark limits every group to `k` rows per task before the shuffle, so a huge group costs nothing extra.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(score.desc(), tie_break_col)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def add_sorted_row_index(
    df: DataFrame, sort_keys: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 0-based row index ordered by `sort_keys`, which must have no ties.

    Rows are range-partitioned, then sorted and indexed within each partition. Only partition sizes are collected.
    """
    # Range bounds come from a sampling pass, so counting and indexing must read the same stored partitions.
    with cached(df):
        return add_row_index(
            df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            index_col,
        )


def add_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Checkpoint a DataFrame and add a consecutive 0-based row index in its current physical order."""
    with_ids = checkpoint_table(
        df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, POSITION_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    local_index = F.col(index_col).bitwiseAND((1 << POSITION_BITS) - 1)
    return with_ids.withColumn(
        index_col, array_literal(offsets, "bigint")[partition_id] + local_index
    )
