"""Time-based holdout split: reviews from earlier years are used for training and later ones for validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.labels import (
    TRAIN,
    VALIDATION,
    finite_rating,
    review_year,
    assign_split,
)
from stargauge.settings import CUTOFF_YEAR


def with_split(reviews: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Add `review_year`, `label` and `split` columns derived from `review_time` and `overall`."""
    labeled = reviews.withColumns(
        {
            "review_year": review_year("review_time"),
            "label": finite_rating(F.col("overall")),
        }
    )
    return labeled.withColumn(
        "split", assign_split(F.col("review_year"), F.col("label"), cutoff_year)
    )


def filter_train_and_validation(df: DataFrame) -> DataFrame:
    """Return the rows in the training and validation sets."""
    return df.filter(F.col("split").isin(TRAIN, VALIDATION))


def filter_train(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter(F.col("split") == TRAIN)


def filter_validation(df: DataFrame) -> DataFrame:
    """Return the rows in the validation set."""
    return df.filter(F.col("split") == VALIDATION)
