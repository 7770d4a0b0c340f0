"""Jobs that train a single linear model, save it with its dependencies, and reload it for scoring.

The model is saved in the output's `model` folder, using the input table names. That folder can be passed to the
scoring jobs as their data, overriding only the location of the reviews. If training diverges, a warning is logged
and no weights are saved.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.errors import rmse
from stargauge.models.linear import predict_from_features, predict_from_words
from stargauge.models.sweeps import LinearFit, fit_steps
from stargauge.operators.embeddings import build_embedding_features, get_vector_size
from stargauge.operators.histograms import format_histogram
from stargauge.operators.holdout import (
    filter_train_and_validation,
    filter_validation,
    with_split,
)
from stargauge.operators.tokens import tokenized
from stargauge.operators.vocabulary import filter_to_used_words
from stargauge.plans.clusters import refine_cluster_centres
from stargauge.plans.ingest import line_files
from stargauge.plans.steps import (
    compute_embedding_word_scores,
    build_histogram_examples,
    compute_histogram_word_scores,
    read_train_and_validation_documents,
    read_model_weights,
    materialize_token_corpus,
)
from stargauge.registry import job
from stargauge.runtime.scratch import cached
from stargauge.settings import (
    CUTOFF_YEAR,
    DESCENT_ITERATIONS,
    KMEANS_ITERATIONS,
    NUM_CLUSTERS,
)
from stargauge.sources.inputs import (
    LINE_POSITION_COLUMNS,
    Data,
    Inputs,
    quarantine,
    read_table,
)
from stargauge.sources.json_lines import (
    MALFORMED,
    parse_lines,
    read_numbered_lines,
    records,
)
from stargauge.sources.outputs import Outputs

logger = logging.getLogger(__name__)

EMBEDDING_STEP = 15.0
HISTOGRAM_STEP = 100.0


def save_model(outputs: Outputs, data: Data, **tables: DataFrame) -> Inputs:
    """Write model tables, and return the inputs with these tables overriding any of the same name."""
    inputs = Inputs.of(data)
    relative_paths = {name: f"model/{name}.parquet" for name in tables}
    for name, table in tables.items():
        outputs.write(relative_paths[name], table)
    return replace(
        inputs,
        tables={
            **inputs.tables,
            **{name: outputs.path(path) for name, path in relative_paths.items()},
        },
    )


def read_corpus_word_vectors(outputs: Outputs, data: Data) -> DataFrame:
    """Read the stored word vectors, filtered to the corpus vocabulary."""
    return filter_to_used_words(
        read_table(outputs.spark, data, "word_vectors"),
        materialize_token_corpus(outputs, data),
    )


@job
def fit_embedding_linear_weights(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    step: float = EMBEDDING_STEP,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Train a linear model on mean word vectors, and save it with the corpus word vectors for scoring."""
    outputs = Outputs(spark, output)
    documents = read_train_and_validation_documents(spark, data, cutoff_year)
    fit, model = _fit_on_mean_vectors(outputs, data, documents, step, max_iterations)
    return _with_validation_metrics(
        read_table(spark, model, "linear_weights"),
        fit,
        documents,
        compute_embedding_word_scores(spark, model),
    )


@job
def fit_histogram_linear_weights(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    step: float = HISTOGRAM_STEP,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Train a linear model on word-cluster shares, and save it with its clusters for scoring."""
    outputs = Outputs(spark, output)
    documents = read_train_and_validation_documents(spark, data, cutoff_year)
    model = save_model(
        outputs, data, word_clusters=read_table(spark, data, "word_clusters")
    )
    examples = build_histogram_examples(spark, model, cutoff_year, num_clusters)
    fit, model = _fit_and_save(
        outputs, model, "histogram", examples, num_clusters, step, max_iterations
    )
    return _with_validation_metrics(
        read_table(spark, model, "linear_weights"),
        fit,
        documents,
        compute_histogram_word_scores(spark, model),
    )


@job
def recluster_and_refit(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    kmeans_iterations: int = KMEANS_ITERATIONS,
    step: float = HISTOGRAM_STEP,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Recluster the words starting from the stored centroids, then rebuild the histograms and refit the model.

    Writes the output tables of `refine_cluster_centres`, plus `histogram_sets`, the model and its `predictions`.
    """
    outputs = Outputs(spark, output)
    refine_cluster_centres(
        spark, data, outputs.folder, max_iterations=kmeans_iterations
    )
    refined_inputs = Inputs.of(data).with_table(
        "word_clusters", outputs.path("word_clusters")
    )
    model = save_model(
        outputs, data, word_clusters=read_table(spark, refined_inputs, "word_clusters")
    )
    num_clusters = max(1, read_table(spark, data, "cluster_centres").count())
    examples = outputs.write(
        "histogram_sets",
        build_histogram_examples(spark, model, cutoff_year, num_clusters),
        ["split"],
    )
    fit, model = _fit_and_save(
        outputs, model, "histogram", examples, num_clusters, step, max_iterations
    )

    examples_with_histogram = examples.withColumn("histogram", format_histogram())
    predictions = predict_from_features(
        examples_with_histogram,
        read_model_weights(spark, model, "histogram"),
        num_clusters,
    )
    prediction = F.when(F.lit(fit.has_weights), F.col("prediction"))
    return outputs.write(
        "predictions", predictions.withColumn("prediction", prediction)
    )


@job
def json_to_rating_predictions(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    step: float = EMBEDDING_STEP,
    max_iterations: int = DESCENT_ITERATIONS,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Train a model on raw JSON Lines files, and score each non-blank line or report why it was not scored.

    Writes the model, plus `records`, `quarantine` and `predictions`, which include the source file and line number.
    """
    outputs = Outputs(spark, output)
    with cached(
        parse_lines(
            read_numbered_lines(spark, line_files(outputs, data, in_order=True))
        )
    ) as lines:
        quarantine(outputs, "quarantine", lines)
        reviews = outputs.write(
            "records", with_split(records(lines).drop("raw_line", "kind"), cutoff_year)
        )
    documents = tokenized(reviews, "line_id", "split", "label")
    fit, model = _fit_on_mean_vectors(
        outputs, data, filter_train_and_validation(documents), step, max_iterations
    )

    predictions = predict_from_words(
        documents.select("line_id", "tokens"),
        compute_embedding_word_scores(spark, model),
    )
    scored_reviews = reviews.join(
        predictions.filter(F.lit(fit.has_weights)), "line_id", "left"
    )
    malformed_lines = spark.read.parquet(outputs.path("quarantine")).select(
        *LINE_POSITION_COLUMNS, F.lit(MALFORMED).alias("split")
    )
    results = scored_reviews.select(
        *LINE_POSITION_COLUMNS, "split", "label", "prediction"
    ).unionByName(malformed_lines, allowMissingColumns=True)
    return outputs.write("predictions", results)


def _fit_on_mean_vectors(
    outputs: Outputs, data: Data, documents: DataFrame, step: float, max_iterations: int
) -> tuple[LinearFit, Inputs]:
    model = save_model(
        outputs, data, word_vectors=read_corpus_word_vectors(outputs, data)
    )
    vectors = read_table(outputs.spark, model, "word_vectors")
    examples = build_embedding_features(documents, vectors)
    return _fit_and_save(
        outputs,
        model,
        "embedding",
        examples,
        get_vector_size(vectors),
        step,
        max_iterations,
    )


def _fit_and_save(
    outputs: Outputs,
    data: Data,
    model_name: str,
    examples: DataFrame,
    num_features: int,
    step: float,
    max_iterations: int,
) -> tuple[LinearFit, Inputs]:
    [fit] = fit_steps(examples, num_features, [step], max_iterations)
    if fit.run.diverged:
        logger.warning(
            "The %r model diverged at step size %s, so no weights are stored.",
            model_name,
            step,
        )
    return fit, save_model(
        outputs, data, linear_weights=fit.weight_table(outputs.spark, model_name)
    )


def _with_validation_metrics(
    weights: DataFrame, fit: LinearFit, documents: DataFrame, word_scores: DataFrame
) -> DataFrame:
    validation_rmse = (
        predict_from_words(filter_validation(documents), word_scores)
        .agg(rmse())
        .first()[0]
    )
    metrics = {
        "iterations": F.lit(fit.run.iterations),
        "validation_rmse": F.lit(validation_rmse).cast("double"),
    }
    return weights.withColumns(metrics)
