"""Document embeddings computed by averaging word vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from stargauge.functions.vectors import mean_array
from stargauge.operators.lookup import join_words, summarise_known_words
from stargauge.operators.tokens import get_passthrough_columns, explode_tokens
from stargauge.runtime.arrays import to_lists, to_matrix
from stargauge.runtime.sizing import fits_broadcast
from stargauge.settings import VECTOR_SIZE


def get_vector_size(word_vectors: DataFrame) -> int:
    """Return the embedding dimension, or the default if there are no vectors."""
    row = word_vectors.select(F.size("vector")).first()
    return row[0] if row else VECTOR_SIZE


def compute_mean_embeddings(documents: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Replace `tokens` with `n_known` and `embedding`, the mean vector of the in-vocabulary tokens.

    Repeated tokens count each time. Documents with no in-vocabulary tokens are dropped.
    """
    word_vectors = word_vectors.select("word", "vector")
    if fits_broadcast(word_vectors):
        table = word_vectors.toArrow()
        dimensions = np.ascontiguousarray(to_matrix(table["vector"]).T)
        output_field = StructField("embedding", ArrayType(DoubleType()))
        return summarise_known_words(
            documents, table["word"], dimensions, _average_vectors, output_field
        )
    known_tokens = join_words(explode_tokens(documents), word_vectors)
    return known_tokens.groupBy(*get_passthrough_columns(documents)).agg(
        F.count("*").cast("int").alias("n_known"),
        mean_array("vector", get_vector_size(word_vectors)).alias("embedding"),
    )


def build_embedding_features(
    documents: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Like `compute_mean_embeddings`, but return the mean as a dense ML vector named `features`."""
    embeddings = compute_mean_embeddings(documents, word_vectors)
    return embeddings.withColumn("features", array_to_vector("embedding")).drop(
        "embedding"
    )


def _average_vectors(
    dimensions: np.ndarray, found: np.ndarray, n_known: np.ndarray
) -> pa.Array:
    # Sum one dimension at a time to avoid copying a full vector per token, however long the document is.
    offsets = np.cumsum(n_known) - n_known
    sums = np.column_stack(
        [np.add.reduceat(dimension[found], offsets) for dimension in dimensions]
    )
    return to_lists(sums / n_known[:, None])
