"""Prediction error metrics computed from the `prediction` and `label` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def error(prediction_col: str = "prediction") -> Column:
    """Return the prediction minus the label."""
    return F.col(prediction_col) - F.col("label")


def mse(prediction_col: str = "prediction") -> Column:
    """Aggregate function: return the mean squared error, or null for empty input."""
    return F.avg(error(prediction_col) ** 2)


def rmse(prediction_col: str = "prediction") -> Column:
    """Aggregate function: return the root mean squared error, or null for empty input."""
    return F.sqrt(mse(prediction_col))
