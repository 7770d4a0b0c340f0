"""Word statistics over documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.tokens import explode_tokens


def distinct_words(documents: DataFrame) -> DataFrame:
    """Return one row per distinct `word` in the documents."""
    return explode_tokens(documents).select("word").distinct()


def count_words(documents: DataFrame) -> DataFrame:
    """Return each word's total occurrence count as (word, n_tokens)."""
    return explode_tokens(documents).groupBy("word").agg(F.count("*").alias("n_tokens"))


def count_texts_per_word(documents: DataFrame) -> DataFrame:
    """Return each word's document frequency as (word, n_texts)."""
    deduplicated = documents.withColumn("tokens", F.array_distinct("tokens"))
    return count_words(deduplicated).withColumnRenamed("n_tokens", "n_texts")


def count_words_and_texts(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute (word, n_tokens, n_texts) and any extra aggregates in a single pass, without shuffling document ids."""
    # Append each document's distinct tokens to its full token array; `position` distinguishes the two segments.
    combined_tokens = F.concat("tokens", F.array_distinct("tokens"))
    extended_documents = documents.withColumns(
        {"length": F.size("tokens"), "tokens": combined_tokens}
    )
    is_original_token = F.col("position") < F.col("length")
    counts = F.count_if(is_original_token).alias("n_tokens"), F.count_if(
        ~is_original_token
    ).alias("n_texts")
    return explode_tokens(extended_documents).groupBy("word").agg(*counts, *aggregates)


def filter_to_used_words(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep the rows of `df` whose `word` occurs in the documents."""
    return df.join(distinct_words(documents), "word", "left_semi")
