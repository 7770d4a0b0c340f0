"""Hashed term counts, document frequencies and TF-IDF.

Frequencies are rows of (bucket, doc_freq). As in a rollup, the row with a null bucket is the grand total: it
counts all documents, including those without tokens. Two such tables are merged by summing per bucket.
"""

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import vector_indices
from stargauge.operators.features import scale_features
from stargauge.settings import HASH_WIDTH


def term_counts(documents: DataFrame, width: int = HASH_WIDTH) -> DataFrame:
    """Replace `tokens` with `features`, a sparse vector of token counts per MurmurHash3 bucket."""
    return (
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=width)
        .transform(documents)
        .drop("tokens")
    )


def with_bucket(words: DataFrame, width: int = HASH_WIDTH) -> DataFrame:
    """Add the `bucket` that each `word` is hashed to."""
    hashed = term_counts(words.withColumn("tokens", F.array("word")), width)
    return hashed.withColumn("bucket", vector_indices("features")[0]).drop("features")


def document_frequencies(counts: DataFrame) -> DataFrame:
    """Compute document frequencies from term count vectors."""
    return compute_frequency_deltas(
        counts.select(
            vector_indices("features").alias("buckets"), F.lit(1).alias("sign")
        )
    )


def compute_frequency_deltas(changes: DataFrame) -> DataFrame:
    """Compute net frequency changes from the `buckets` of added (`sign` 1) and removed (`sign` -1) documents."""
    exploded = changes.select(
        F.explode(F.array_append("buckets", F.lit(None))).alias("bucket"), "sign"
    )
    return exploded.groupBy("bucket").agg(F.sum("sign").alias("doc_freq"))


def compute_idf(frequencies: DataFrame) -> DataFrame:
    """Compute (bucket, doc_freq, n_documents, idf) from stored document frequencies."""
    n_documents = (
        frequencies.filter(F.col("bucket").isNull()).select("doc_freq").scalar()
    )
    buckets = frequencies.filter(F.col("bucket").isNotNull()).withColumn(
        "n_documents", n_documents
    )
    return buckets.withColumn(
        "idf", F.log((F.col("n_documents") + 1) / (F.col("doc_freq") + 1))
    )


def compute_tfidf(
    counts: DataFrame, frequencies: DataFrame, width: int = HASH_WIDTH
) -> DataFrame:
    """Convert term counts to TF-IDF: count * ln((documents + 1) / (doc_freq + 1)).

    There are only `width` IDF weights regardless of corpus size, so they are collected and applied row by row.
    """
    table = frequencies.toArrow()
    doc_freq = np.zeros(width + 1)
    doc_freq[pc.fill_null(table["bucket"], width).to_numpy()] = table[
        "doc_freq"
    ].to_numpy()
    return scale_features(
        counts, np.log((doc_freq[width] + 1) / (doc_freq[:width] + 1))
    )
