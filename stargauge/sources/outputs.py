"""Write a job's outputs as named Parquet tables."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.runtime.scratch import scratch_folder
from stargauge.runtime.sizing import get_task_slots
from stargauge.sources import files

STAGE_MARKER = "_stage.json"


class Outputs:
    """A job's output folder. Defaults to a new scratch folder inside the cluster's shared folder.

    Only the job's own named tables are overwritten. Other contents of the folder are left untouched.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.is_scratch = folder is None
        self.folder = (
            scratch_folder(spark) if self.is_scratch else str(folder).rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a named table and read it back."""
        replace_table(df, self.path(name), partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def stage(
        self,
        name: str,
        build: Callable,
        sources: Sequence[str],
        reuse: bool = True,
        **settings,
    ) -> str:
        """Call `build` to write the output `name`, unless it can be reused, and return its location.

        An output is reused if it was fully built from the same `sources` files with the same `settings`.
        Rebuilding a stage changes its files, which invalidates every stage that lists it as a source.
        """
        location = self.path(name)
        if self.is_scratch:
            build()
            return location
        # The marker is stored inside the output, so it is deleted as soon as an overwrite starts.
        marker_path = f"{location}/{STAGE_MARKER}"
        cache_key = json.dumps(
            {"sources": fingerprint(self.spark, sources), **settings}, sort_keys=True
        ).encode()
        if not reuse or files.read_bytes(self.spark, marker_path) != cache_key:
            build()
            files.write_bytes(self.spark, marker_path, cache_key)
        return location


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite all partitions of a Parquet table, regardless of the session's partition overwrite mode."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files at the locations, without reading their content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return (
        files_df.coalesce(get_task_slots(spark))
        .agg(F.hex(F.zeroifnull(digest)))
        .first()[0]
    )
