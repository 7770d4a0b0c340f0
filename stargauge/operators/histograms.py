"""Word-cluster histograms: the share of each document's tokens in each cluster."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stargauge.functions.vectors import vector_indices, vector_values
from stargauge.operators.features import normalize_features
from stargauge.operators.lookup import join_words, summarise_known_words
from stargauge.operators.tokens import get_passthrough_columns, explode_tokens
from stargauge.runtime.arrays import to_sparse_vectors
from stargauge.runtime.sizing import fits_broadcast
from stargauge.settings import NUM_CLUSTERS


def compute_cluster_shares(
    documents: DataFrame, word_clusters: DataFrame, width: int = NUM_CLUSTERS
) -> DataFrame:
    """Replace `tokens` with `n_known` and `features`, a sparse vector of token shares per cluster.

    Tokens without a cluster are ignored, and documents with no remaining tokens are dropped.
    """
    word_clusters = word_clusters.select("word", _validate_cluster_index(width))
    if fits_broadcast(word_clusters):
        table = word_clusters.toArrow()
        clusters = table["cluster_index"].to_numpy()
        field = StructField("features", VectorUDT())
        return summarise_known_words(
            documents,
            table["word"],
            clusters,
            partial(_build_share_vectors, width),
            field,
        )
    known_tokens = join_words(explode_tokens(documents), word_clusters)
    doc_clusters = known_tokens.groupBy(*get_passthrough_columns(documents)).agg(
        F.count("*").cast("int").alias("n_known"),
        F.collect_list("cluster_index").cast("array<string>").alias("clusters"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(index) for index in range(width)], "clusters", "features"
    )
    return normalize_features(
        vectorizer.transform(doc_clusters).drop("clusters"), p=1.0
    )


def token_count(share: Column) -> Column:
    """Convert a cluster share back to a token count using the row's `n_known`."""
    return F.rint(share * F.col("n_known")).cast("int")


def format_histogram() -> Column:
    """Format a row of `compute_cluster_shares` as token counts in cluster order, e.g. '7:2 1999:1'."""

    def format_entry(index: Column, share: Column) -> Column:
        return F.concat(
            index.cast("string"), F.lit(":"), token_count(share).cast("string")
        )

    return F.array_join(
        F.zip_with(vector_indices("features"), vector_values("features"), format_entry),
        " ",
    )


def _build_share_vectors(
    width: int, clusters: np.ndarray, found: np.ndarray, n_known: np.ndarray
) -> pa.Array:
    row_offsets = np.arange(len(n_known) + 1) * width
    flat_indices, counts = np.unique(
        np.repeat(row_offsets[:-1], n_known) + clusters[found], return_counts=True
    )
    rows, indices = np.divmod(flat_indices, width)
    return to_sparse_vectors(
        width,
        np.searchsorted(flat_indices, row_offsets),
        indices,
        counts / n_known[rows],
    )


def _validate_cluster_index(width: int) -> Column:
    index = F.col("cluster_index")
    error_message = F.format_string(
        f"Cluster %d does not fit a histogram of width {width}.", index
    )
    return (
        F.when(index.between(0, width - 1), index)
        .otherwise(F.raise_error(error_message))
        .alias("cluster_index")
    )
