"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is written to its own folder and becomes visible only once its commit marker exists. Retrying
an interrupted batch either completes it or is a no-op, and readers never see a partial batch.
"""

import math
import re
from collections.abc import Callable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stargauge.runtime.arrays import to_struct_type, create_small_dataframe
from stargauge.sources import files
from stargauge.sources.outputs import replace_table

COMMIT_MARKER = "_COMMITTED"
BATCHES_PER_SNAPSHOT = 16


class AppendTable:
    """An append-only table with idempotent batch commits."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = partition_by
        self.schema = to_struct_type(schema)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch, unless it is already committed."""
        if not self.has(batch_id):
            replace_table(
                df.select(*self.schema.names), self._path(batch_id), self.partition_by
            )
            files.write_bytes(
                self.spark, f"{self._path(batch_id)}/{COMMIT_MARKER}", b""
            )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return files.is_file(self.spark, f"{self._path(batch_id)}/{COMMIT_MARKER}")

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs less than `before`, in ascending order."""
        marker_paths = files.glob(self.spark, f"{self._path('*')}/{COMMIT_MARKER}")
        batch_ids = (
            int(re.search(rf"=(\d+)/{COMMIT_MARKER}$", path)[1])
            for path in marker_paths
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        paths = [
            self._path(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*paths).select(*self.schema.names)

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch={batch_id}"


class RunningTable:
    """A keyed table whose rows are updated by later batches, such as running totals or latest versions.

    Each batch stores only its changes, one row per key. Reads apply them to the latest snapshot with
    `merge(snapshot, changes)`, and periodic snapshots keep that cheap. Batch IDs must be consecutive,
    so that batches older than the latest snapshot do not need to be listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        self.merge = merge
        self.snapshot_every = snapshot_every
        self._changes = AppendTable(spark, f"{folder}/changes", schema)
        self._snapshots = AppendTable(spark, f"{folder}/snapshots", schema)

    def commit(self, batch_id: int, changes_df: DataFrame) -> None:
        """Idempotently commit a batch's changes and write a snapshot if one is due."""
        self._changes.commit(batch_id, changes_df)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._snapshots.commit(batch_id, self.read(before=batch_id + 1))

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self._changes.batches(), default=-1) + 1

    def changes(self, batch_id: int) -> DataFrame:
        """Read the changes of a single committed batch."""
        return self._changes.read([batch_id])

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table state, or its state prior to batch `before`."""
        if snapshot_ids := self._snapshots.batches(before):
            base_df = self._snapshots.read(snapshot_ids[-1:])
            unmerged_ids = list(
                takewhile(
                    lambda i: i < before and self._changes.has(i),
                    count(snapshot_ids[-1] + 1),
                )
            )
        else:
            batch_ids = self._changes.batches(before)
            base_df = self._changes.read(batch_ids[:1])
            unmerged_ids = batch_ids[1:]
        return (
            self.merge(base_df, self._changes.read(unmerged_ids))
            if unmerged_ids
            else base_df
        )
