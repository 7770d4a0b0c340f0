"""Row-wise transformations of the ML vectors in a `features` column. None of them requires a shuffle."""

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import vector_indices, vector_values


def normalize_features(df: DataFrame, p: float) -> DataFrame:
    """Scale each vector to unit p-norm. Zero vectors stay zero."""
    return _transform_features(df, Normalizer(p=p))


def scale_features(df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Multiply each vector element-wise by `factors`."""
    return _transform_features(
        df, ElementwiseProduct(scalingVec=Vectors.dense(factors))
    )


def explode_features(df: DataFrame, index_col: str, value_col: str) -> DataFrame:
    """Explode each sparse vector into one row per stored entry, keeping the other columns."""
    entries = F.arrays_zip(vector_indices("features"), vector_values("features"))
    return df.select("*", F.inline(entries).alias(index_col, value_col)).drop(
        "features"
    )


def _transform_features(df: DataFrame, transformer: Transformer) -> DataFrame:
    transformed = transformer.setParams(
        inputCol="features", outputCol="new_features"
    ).transform(df)
    return transformed.drop("features").withColumnRenamed("new_features", "features")
