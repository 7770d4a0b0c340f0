"""Jobs that fit linear rating models without an intercept and evaluate them on the holdout set.

Each sweep writes its results to a table named after the job. `rmse` is null for step sizes that diverge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import TRAIN, VALIDATION
from stargauge.models.descent import run_gradient_descent
from stargauge.models.optimum import factor_by_split
from stargauge.models.sweeps import (
    compute_learning_curve,
    sweep_cutoffs,
    sweep_penalties,
    sweep_steps,
)
from stargauge.models.wide import wide_problem
from stargauge.operators.embeddings import (
    build_embedding_features,
    compute_mean_embeddings,
    get_vector_size,
)
from stargauge.operators.features import normalize_features
from stargauge.operators.holdout import filter_train
from stargauge.plans.clusters import write_vocabulary_vectors
from stargauge.plans.steps import (
    build_histogram_examples,
    read_train_and_validation_documents,
    materialize_tfidf_sets,
)
from stargauge.registry import job
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.settings import (
    CUTOFF_YEAR,
    DESCENT_ITERATIONS,
    EMBEDDING_STEPS,
    HASH_WIDTH,
    HISTOGRAM_STEPS,
    NUM_CLUSTERS,
    RAW_TFIDF_ITERATIONS,
    RAW_TFIDF_STEPS,
    UNIT_TFIDF_STEPS,
)
from stargauge.sources.inputs import Data, Inputs, read_table
from stargauge.sources.outputs import Outputs, fingerprint


@job
def tfidf_linear_sweep(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    steps: tuple[float, ...] = RAW_TFIDF_STEPS,
    max_iterations: int = RAW_TFIDF_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Compare gradient descent step sizes on raw TF-IDF features from the stored `tfidf_sets`."""
    outputs = Outputs(spark, output)
    examples = materialize_tfidf_sets(outputs, data, cutoff_year)
    return outputs.write(
        "tfidf_linear_sweep", sweep_steps(examples, HASH_WIDTH, steps, max_iterations)
    )


@job
def tfidf_l2_linear_sweep(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    steps: tuple[float, ...] = UNIT_TFIDF_STEPS,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Compare gradient descent step sizes on the stored `tfidf_sets` after L2 normalization."""
    outputs = Outputs(spark, output)
    examples = normalize_features(
        materialize_tfidf_sets(outputs, data, cutoff_year), p=2.0
    )
    return outputs.write(
        "tfidf_l2_linear_sweep",
        sweep_steps(examples, HASH_WIDTH, steps, max_iterations),
    )


@job
def embedding_linear_sweep(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    steps: tuple[float, ...] = EMBEDDING_STEPS,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Compare gradient descent step sizes on mean word vectors.

    The vocabulary is limited to words that have a stored vector and occur in the stored `token_corpus`.
    """
    outputs = Outputs(spark, output)
    vectors = write_vocabulary_vectors(outputs, data)
    examples = build_embedding_features(
        read_train_and_validation_documents(spark, data, cutoff_year), vectors
    )
    return outputs.write(
        "embedding_linear_sweep",
        sweep_steps(examples, get_vector_size(vectors), steps, max_iterations),
    )


@job
def histogram_linear_sweep(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    steps: tuple[float, ...] = HISTOGRAM_STEPS,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Compare gradient descent step sizes on word-cluster shares."""
    examples = build_histogram_examples(spark, data, cutoff_year, num_clusters)
    results = sweep_steps(examples, num_clusters, steps, max_iterations)
    return Outputs(spark, output).write("histogram_linear_sweep", results)


@job
def fit_tfidf_linear_weights(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    step: float = 2.0,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Train a single model on L2-normalized TF-IDF and save it for scoring.

    Writes `linear_weights` alongside the required `document_frequencies`. Each pass over the data is
    checkpointed in `training_journal`, so an interrupted run resumes and produces the same weights.
    """
    outputs = Outputs(spark, output)
    train_examples = normalize_features(
        filter_train(materialize_tfidf_sets(outputs, data, cutoff_year)), p=2.0
    )
    tfidf_sets_path = Inputs.of(data).tables.get(
        "tfidf_sets", outputs.path("tfidf_sets")
    )
    journal_path = outputs.path(
        f"training_journal/{fingerprint(spark, [tfidf_sets_path])}"
    )
    with wide_problem(train_examples, HASH_WIDTH, journal_path) as problem:
        [run] = run_gradient_descent(problem, [step], max_iterations)
    weights = pa.table(
        {"feature_index": problem.features.astype(np.int32), "weight": run.weights}
    )
    metadata_columns = {
        "model_name": F.lit("tfidf"),
        "iterations": F.lit(run.iterations),
    }
    stored_weights = outputs.write(
        "linear_weights", spark.createDataFrame(weights).withColumns(metadata_columns)
    )
    return stored_weights.select(
        F.col("feature_index").alias("bucket"), "weight", "iterations"
    )


@job
def histogram_learning_curve(
    spark: SparkSession,
    data: Data,
    *,
    step: float = 100.0,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Report the errors after each gradient descent iteration on cluster shares, to check a step size's convergence."""
    examples = build_histogram_examples(spark, data, cutoff_year, num_clusters)
    return compute_learning_curve(examples, num_clusters, step, max_iterations)


@job
def rolling_year_backtest(
    spark: SparkSession,
    data: Data,
    *,
    cutoff_years: tuple[int, ...] = (2010, 2011, 2012, 2013, 2014),
    step: float = 100.0,
    max_iterations: int = DESCENT_ITERATIONS,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Refit the model on cluster shares at several cutoff years, to check whether one holdout is representative."""
    examples = build_histogram_examples(
        spark, data, CUTOFF_YEAR, num_clusters, "review_year"
    ).drop("split")
    return sweep_cutoffs(examples, num_clusters, cutoff_years, step, max_iterations)


@job
def embedding_least_squares(
    spark: SparkSession, data: Data, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute the least-squares solution on mean word vectors, which gradient descent only approximates."""
    examples = compute_mean_embeddings(
        read_train_and_validation_documents(spark, data, cutoff_year),
        read_table(spark, data, "word_vectors"),
    )
    factors = factor_by_split(examples, "embedding")
    rows = []
    if TRAIN in factors:
        weights = factors[TRAIN].shortest_solution()
        rmse_values = [
            factors[split].rmse(weights) if split in factors else None
            for split in (TRAIN, VALIDATION)
        ]
        rows = [(dim, weight, *rmse_values) for dim, weight in enumerate(weights)]
    return create_small_dataframe(
        spark, rows, "dim int, weight double, train_rmse double, validation_rmse double"
    )


@job
def tfidf_ridge_optimum(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    penalties: tuple[float, ...] = (0.001, 0.0001),
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Fit lightly regularized ridge models on L2-normalized TF-IDF to convergence, to show the achievable error."""
    examples = normalize_features(
        materialize_tfidf_sets(Outputs(spark, output), data, cutoff_year), p=2.0
    )
    return sweep_penalties(examples, HASH_WIDTH, penalties)
