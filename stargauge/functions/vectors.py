"""Double-precision arithmetic on numeric arrays, and accessors for ML vectors."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.settings import TIE_DECIMALS


def array_literal(values: Sequence[float], element_type: str = "double") -> Column:
    """Build an array literal, sent to the JVM as a single JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def element_sum(array: Column | str) -> Column:
    """Return the sum of an array's elements, or 0 for an empty array."""
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(array: Column | str) -> Column:
    """Return the Euclidean norm of an array."""
    return F.aggregate(
        array, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x, F.sqrt
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return element_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return element_sum(
        F.zip_with(left, right, lambda x, y: (x.cast("double") - y) ** 2)
    )


def mean_array(column_name: str, size: int) -> Column:
    """Aggregate function: return the element-wise mean of arrays of length `size`, using map-side aggregation."""
    means = ", ".join(
        f"try_divide(sum(`{column_name}`[{position}]), count(*))"
        for position in range(size)
    )
    return F.expr(f"array({means})")


def vector_indices(vector: Column | str) -> Column:
    """Return the stored indices of a sparse ML vector, in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def vector_values(vector: Column | str) -> Column:
    """Return the stored values of an ML vector."""
    return F.unwrap_udt(vector)["values"]


def rounded_sort_key(score: Column | str) -> Column:
    """Return a sort key that ties scores that are equal when rounded to `TIE_DECIMALS` decimal places."""
    return F.rint(F.try_multiply(score, F.lit(10.0**TIE_DECIMALS)))
