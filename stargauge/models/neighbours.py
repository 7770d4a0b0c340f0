"""Cosine similarity search for a single query. Rows with an all-zero vector are excluded."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal, dot, l2_norm, rounded_sort_key
from stargauge.operators.ranking import get_top_k
from stargauge.settings import NEIGHBOURS

logger = logging.getLogger(__name__)


def get_query_vector(word_vectors: DataFrame, word: str) -> list[float] | None:
    """Return the vector for `word`, or log a warning and return None if it is missing or all zero."""
    row = word_vectors.filter(F.col("word") == word).select("vector").first()
    if row is None or not any(row.vector):
        logger.warning(
            "The query word %r has no vector, so nothing is similar to it.", word
        )
        return None
    return row.vector


def find_most_similar(
    df: DataFrame, key_col: str, vector_col: str, query: list[float] | None, k: int
) -> DataFrame:
    """Return (rank, key, similarity) for the top `k` rows by cosine similarity to `query`, breaking ties by key."""
    if query is None:
        df, query = df.limit(0), []
    similarity = F.try_divide(
        dot(vector_col, array_literal(query)), l2_norm(vector_col) * math.hypot(*query)
    )
    # Zero vectors have null similarity and sort last. Filter them after the top-k so each cosine is computed once.
    top_k = get_top_k(
        df.select(key_col, similarity.alias("similarity")),
        rounded_sort_key("similarity"),
        key_col,
        k,
    )
    return top_k.filter(F.col("similarity").isNotNull())


def synonyms(word_vectors: DataFrame, word: str, k: int = NEIGHBOURS) -> DataFrame:
    """Return (rank, word, similarity) for the `k` words most similar to `word`, excluding the word itself."""
    candidates = word_vectors.filter(F.col("word") != word)
    return find_most_similar(
        candidates, "word", "vector", get_query_vector(word_vectors, word), k
    )
