"""Path resolution and readers for job inputs."""

import logging
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from stargauge.runtime.arrays import to_struct_type, create_small_dataframe
from stargauge.runtime.scratch import cached, get_shared_folder
from stargauge.runtime.sizing import spread
from stargauge.sources.json_lines import (
    malformed,
    parse_lines,
    read_numbered_lines,
    records,
)
from stargauge.sources.outputs import Outputs, fingerprint
from stargauge.sources.schemas import ROW_KEYS, SCHEMAS

logger = logging.getLogger(__name__)

LINE_POSITION_COLUMNS = ("file_name", "line_number")

# Concurrent jobs may try to load the same files.
_load_lock = threading.Lock()


class InputError(ValueError):
    """Raised when an input is unknown or a required input has no location."""


@dataclass(frozen=True)
class Inputs:
    """The location of each input.

    Each input defaults to the Parquet table `<folder>/<name>.parquet` unless overridden in `tables`.
    `json_lines` supplies raw JSON Lines files for `reviews`, `review_corpus` or `review_lines`; they are
    loaded once into `load_folder`, or into the cluster's shared folder if that is unset.
    If `stop_words` has no location, Spark's default English stop words are used.
    """

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    json_lines: Mapping[str, str] = field(default_factory=dict)
    load_folder: str | None = None

    def __post_init__(self) -> None:
        if unknown := self.tables.keys() - SCHEMAS.keys():
            raise InputError(
                f"Unknown tables {sorted(unknown)}; the inputs are {sorted(SCHEMAS)}."
            )
        if unknown := self.json_lines.keys() - ROW_KEYS.keys():
            raise InputError(
                f"Only {sorted(ROW_KEYS)} can be JSON Lines files, not {sorted(unknown)}."
            )

    @classmethod
    def of(cls, data: "Data") -> "Inputs":
        """Convert a folder path to `Inputs`, or return an existing instance unchanged."""
        return data if isinstance(data, Inputs) else cls(str(data))

    def with_table(self, name: str, location: str) -> "Inputs":
        """Return a copy with one table's location overridden."""
        return replace(self, tables={**self.tables, name: location})

    def has(self, name: str) -> bool:
        """Return whether an input has a configured location."""
        return self.folder is not None or name in self.tables or name in self.json_lines

    def location(self, name: str) -> str:
        """Resolve the path of an input."""
        if override_path := self.json_lines.get(name) or self.tables.get(name):
            return override_path
        if self.folder is None:
            raise InputError(
                f"The job reads '{name}', but neither its location nor a data folder is given."
            )
        return f"{self.folder.rstrip('/')}/{name}.parquet"


Data = Inputs | str


def read_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    inputs = Inputs.of(data)
    if name == "stop_words" and not inputs.has(name):
        return create_small_dataframe(
            spark, zip(StopWordsRemover.loadDefaultStopWords("english")), SCHEMAS[name]
        )
    location = (
        load_json_lines(spark, inputs, name)
        if name in inputs.json_lines
        else inputs.location(name)
    )
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_texts(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read an input for text processing, repartitioning it if needed to use every core."""
    return spread(read_table(spark, data, name), ROW_KEYS[name])


def load_json_lines(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Load an input's JSON Lines files into `loaded_<name>`, unless it is up to date, and return its location.

    A row's ID is its line index across all files, ordered by file name. Each row also stores its `file_name` and
    `line_number`. Malformed reviews are quarantined in `malformed_<name>` with those columns, and their count is logged.
    """
    source = inputs.location(name)
    outputs = Outputs(
        spark,
        inputs.load_folder
        or f"{get_shared_folder(spark)}/stargauge-{fingerprint(spark, [source])}",
    )

    def load() -> None:
        lines_df = read_numbered_lines(spark, source).withColumnRenamed(
            "line_id", ROW_KEYS[name]
        )
        if name == "review_lines":
            outputs.write(f"loaded_{name}", lines_df)
            return
        with cached(parse_lines(lines_df)) as parsed_df:
            quarantine(outputs, f"malformed_{name}", parsed_df)
            outputs.write(
                f"loaded_{name}",
                records(parsed_df).select(
                    *to_struct_type(SCHEMAS[name]).names, *LINE_POSITION_COLUMNS
                ),
            )

    with _load_lock:
        return outputs.stage(f"loaded_{name}", load, [source])


def quarantine(outputs: Outputs, name: str, parsed_df: DataFrame) -> None:
    """Write malformed lines and their source positions to a quarantine table, and log their count."""
    if n_malformed := outputs.write(
        name, malformed(parsed_df).select(*LINE_POSITION_COLUMNS, "raw_line")
    ).count():
        logger.warning(
            "%d lines are malformed; see %s.", n_malformed, outputs.path(name)
        )
