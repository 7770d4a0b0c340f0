"""Column expressions for a review's year, label and train/validation split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
VALIDATION = "validation"
UNASSIGNED = "neither"


def review_year(review_time: Column | str) -> Column:
    """Parse the last four characters as a year. Return null unless they are ASCII digits other than 0000."""
    digits = F.substring(review_time, -4, 4)
    return F.when(digits.rlike("[0-9]{4}") & (digits != "0000"), digits.try_cast("int"))


def finite_rating(overall: Column) -> Column:
    """Return the rating if it is finite, otherwise null. Values outside 1 to 5 are preserved."""
    return F.when(F.abs(overall) < float("inf"), overall)


def assign_split(year: Column, label: Column, cutoff_year: int) -> Column:
    """Assign 'train' before the cutoff year, 'validation' in or after it, and 'neither' if year or label is null."""
    return (
        F.when(year.isNull() | label.isNull(), UNASSIGNED)
        .when(year < cutoff_year, TRAIN)
        .otherwise(VALIDATION)
    )
