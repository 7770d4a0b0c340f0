"""Sizing heuristics for task parallelism and broadcast eligibility."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from stargauge.runtime.session import is_local, setting

BROADCAST_LIMIT_SETTING = "spark.stargauge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Per-row hash table overhead, excluding the values themselves.
ROW_OVERHEAD_BYTES = 64

# Approximate input limit for a task that reduces rows to a model-sized aggregate, to keep retries cheap.
INPUT_BYTES_PER_TASK = 1 << 30

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def get_task_slots(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks.

    A cluster may still be acquiring executors, so its shuffle partition count serves as a lower bound.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_aggregation_task_count(table: DataFrame, per_slot: int = 1) -> int:
    """Return the task count for aggregating a table: at least `per_slot` per task slot, scaling with input size."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    input_bytes = sum(scan.relation().sizeInBytes() for scan in scans)
    return max(
        per_slot * get_task_slots(table.sparkSession),
        math.ceil(input_bytes / INPUT_BYTES_PER_TASK),
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than cores; otherwise return it unchanged.

    Hash partitioning on the row key also avoids a shuffle in a later groupBy on that key.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES` within a `with` block.

    The default row limit per batch is never reached when each row holds a whole block of examples.
    """
    return setting(spark, BATCH_BYTES_SETTING, str(BATCH_BYTES))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes that may be collected into one process or broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's decoded size is within the broadcast limit. File size is only a rough proxy."""
    row_bytes = sum(
        (_estimate_value_bytes(field) for field in table.schema),
        F.lit(ROW_OVERHEAD_BYTES),
    )
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_limit(table.sparkSession)


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return F.zeroifnull(F.array_size(field.name)) * 8
    return F.lit(8)
