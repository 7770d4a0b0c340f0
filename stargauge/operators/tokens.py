"""Tokenisation, exploding documents into token rows, and stop word removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.text import tokenize
from stargauge.operators.lookup import join_words

# Stop word lists up to this length are inlined as literals in the query plan; longer lists use an anti join.
MAX_INLINE_STOP_WORDS = 5000


def tokenized(texts: DataFrame, *columns: str) -> DataFrame:
    """Return documents with the given columns and a `tokens` array built from `review_text`."""
    return texts.select(*columns, tokenize("review_text").alias("tokens"))


def get_passthrough_columns(documents: DataFrame) -> list[str]:
    """Return all column names except `tokens`. These identify a document and are passed through with its features."""
    return [name for name in documents.columns if name != "tokens"]


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Return one row per token, with the passthrough columns, zero-based `position` and `word`."""
    # For a non-outer explode, Spark infers a filter on the array size, which would tokenise every text twice.
    occurrences = documents.select(
        *get_passthrough_columns(documents),
        F.posexplode_outer("tokens").alias("position", "word")
    )
    return occurrences.filter(F.col("word").isNotNull())


def collect_by_position(column_name: str) -> Column:
    """Return an aggregate expression that collects a column's values into an array ordered by `position`."""
    return F.sort_array(F.collect_list(F.struct("position", column_name)))[column_name]


def drop_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens that exactly match a stop word, preserving order and duplicates among the remaining tokens."""
    stop_list = [row.word for row in stop_words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(stop_list) <= MAX_INLINE_STOP_WORDS:
        return documents.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(stop_list))
        )
    return _drop_stop_words_by_join(documents, stop_words)


def _drop_stop_words_by_join(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    # Append an empty sentinel token so that documents with no remaining words are not dropped.
    occurrences = explode_tokens(
        documents.withColumn("tokens", F.array_append("tokens", ""))
    )
    filtered = join_words(
        occurrences, stop_words.filter(F.col("word") != "").distinct(), "left_anti"
    )
    return filtered.groupBy(*get_passthrough_columns(documents)).agg(
        F.array_remove(collect_by_position("word"), "").alias("tokens")
    )
