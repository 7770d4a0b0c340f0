"""Helpers for storing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from stargauge.runtime.session import is_local, setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="stargauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/stargauge-{uuid.uuid4().hex}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a table to the shared folder so that a plan can reuse it without recomputation."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize_table(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately, so a long-running job retains only those of its current step.
    """
    spark = table.sparkSession
    folder = scratch_folder(spark)
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        table.write.option("compression", "zstd").partitionBy(*partition_by).parquet(
            folder
        )
    return spark.read.schema(table.schema).parquet(folder)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def broadcasted(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a model of bounded size to the executors and destroy the broadcast on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
