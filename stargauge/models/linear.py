"""Inference for linear models stored as (feature_index, weight) rows.

There is no intercept, missing weights default to 0, and predictions are not clipped.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal, dot, element_sum, vector_values
from stargauge.operators.embeddings import get_vector_size
from stargauge.operators.features import scale_features
from stargauge.operators.lookup import join_words
from stargauge.operators.tokens import get_passthrough_columns, explode_tokens


def dense_weights(weights: DataFrame, width: int) -> np.ndarray:
    """Return the model weights as a dense array, collecting at most `width` rows to the driver."""
    table = (
        weights.filter(F.col("feature_index").between(0, width - 1))
        .select("feature_index", "weight")
        .toArrow()
    )
    dense = np.zeros(width)
    dense[table["feature_index"].to_numpy()] = table["weight"].to_numpy()
    return dense


def predict_from_features(df: DataFrame, weights: DataFrame, width: int) -> DataFrame:
    """Replace the `features` vectors with `prediction`, their dot product with the weights."""
    weighted_df = scale_features(df, dense_weights(weights, width))
    return weighted_df.withColumn(
        "prediction", element_sum(vector_values("features"))
    ).drop("features")


def embedding_word_scores(word_vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """Return (word, score), the per-word predictions of a model trained on mean word vectors."""
    weight_vector = array_literal(dense_weights(weights, get_vector_size(word_vectors)))
    return word_vectors.select("word", dot("vector", weight_vector).alias("score"))


def histogram_word_scores(word_clusters: DataFrame, weights: DataFrame) -> DataFrame:
    """Return (word, score), the per-word predictions of a model trained on normalised cluster histograms."""
    scored = word_clusters.join(
        weights, F.col("cluster_index") == F.col("feature_index"), "left"
    )
    return scored.select("word", F.zeroifnull("weight").alias("score"))


def predict_from_words(documents: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Replace the tokens with `n_known` and `prediction`, the count and mean score of in-vocabulary tokens.

    Mean vectors and cluster histograms both average over a document's known words, so a linear model can
    average per-word scores without building feature vectors. Documents with no known words are dropped.
    """
    scored = join_words(explode_tokens(documents), word_scores)
    return scored.groupBy(*get_passthrough_columns(documents)).agg(
        F.count("*").cast("int").alias("n_known"), F.avg("score").alias("prediction")
    )
