"""Assertions for comparing results, ignoring row order and small floating-point differences."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for column, reference in zip(zip(*actual), zip(*expected), strict=True):
        if any(isinstance(value, float) for value in reference):
            assert [value is None for value in column] == [
                value is None for value in reference
            ]
            np.testing.assert_allclose(
                np.array(column, float),
                np.array(reference, float),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            assert column == reference


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that `result` matches the column names, types and rows of a DuckDB query over the tables in `folder`."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
