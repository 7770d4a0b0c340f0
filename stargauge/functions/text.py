"""Text cleaning and tokenisation."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes match explicitly listed characters with one table lookup, much faster than the ranges A-Z and a-z.
NOT_LETTERS_OR_SPACES = f"[^ {ascii_letters}]+"


def clean_text(text: Column | str) -> Column:
    """Replace each run of characters other than ASCII letters and spaces with a space. Null is treated as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), NOT_LETTERS_OR_SPACES, " ")


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of ASCII letters, preserving order and duplicates.

    Cleaning comes first because lower-casing turns U+0130 and U+212A into ASCII letters.
    """
    return F.array_remove(F.split(F.lower(clean_text(text)), " "), "")


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""
