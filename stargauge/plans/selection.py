"""Model selection across feature representations, regressors and hyperparameters, and scoring with the best model."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.forest import predict_forest
from stargauge.models.linear import predict_from_features, predict_from_words
from stargauge.models.sweeps import LinearFit, fit_forest_sizes, fit_steps
from stargauge.operators.embeddings import build_embedding_features, get_vector_size
from stargauge.operators.features import normalize_features
from stargauge.operators.histograms import compute_cluster_shares
from stargauge.operators.holdout import filter_train, filter_validation, with_split
from stargauge.operators.tfidf import term_counts, compute_tfidf
from stargauge.plans import steps
from stargauge.plans.clusters import write_vocabulary_vectors
from stargauge.plans.scoring import tfidf_predictions
from stargauge.plans.training import save_model
from stargauge.registry import job
from stargauge.runtime.arrays import to_struct_type, create_small_dataframe
from stargauge.runtime.concurrency import side_by_side
from stargauge.runtime.scratch import materialize_table
from stargauge.settings import (
    CUTOFF_YEAR,
    DESCENT_ITERATIONS,
    EMBEDDING_STEPS,
    FOREST_SIZES,
    HASH_WIDTH,
    HISTOGRAM_STEPS,
    NUM_CLUSTERS,
    RAW_TFIDF_ITERATIONS,
    RAW_TFIDF_STEPS,
    SEED,
    TIE_DECIMALS,
    UNIT_TFIDF_STEPS,
)
from stargauge.sources.inputs import Data, Inputs, read_table
from stargauge.sources.outputs import Outputs

CANDIDATE_SCHEMA = "n_common bigint, sweep string, candidate double, common_rmse double"


@dataclass(frozen=True)
class Representation:
    """A feature representation: its examples, feature dimension and the tables required to featurize text."""

    model_name: str
    examples: DataFrame
    width: int
    needs: Mapping[str, DataFrame]


@dataclass(frozen=True)
class Candidate:
    """A model fitted with one hyperparameter value of a sweep. `tables` builds the tables needed to save it."""

    n_common: int
    sweep: str
    setting: float
    rmse: float | None
    model_name: str
    tables: Callable[[], Mapping[str, DataFrame]]

    @property
    def figures(self) -> tuple:
        """The candidate's results as a row matching `CANDIDATE_SCHEMA`."""
        return self.n_common, self.sweep, float(self.setting), self.rmse


@job
def select_best_rating_model(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    forest_sizes: tuple[int, ...] = FOREST_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Select the lowest-RMSE candidate across the five sweeps, save it, and use it to predict every review's rating.

    A standalone sweep is evaluated on the reviews its representation retains. Here all sweeps use the validation
    reviews common to every representation. Ties go to the earlier sweep, then the smaller hyperparameter value.
    Writes `candidates`, the best `model` and its `predictions`. If no candidate has an RMSE, no model is saved
    and `predictions` is empty.
    """
    outputs = Outputs(spark, output)
    raw_tfidf, normalized_tfidf, mean_embeddings, cluster_shares = (
        _build_representations(outputs, data, cutoff_year, num_clusters)
    )
    sweep_results = side_by_side(
        spark,
        partial(
            _fit_linear_candidates,
            "tfidf_linear_sweep",
            raw_tfidf,
            RAW_TFIDF_STEPS,
            RAW_TFIDF_ITERATIONS,
        ),
        partial(
            _fit_linear_candidates,
            "tfidf_l2_linear_sweep",
            normalized_tfidf,
            UNIT_TFIDF_STEPS,
        ),
        partial(
            _fit_linear_candidates,
            "embedding_linear_sweep",
            mean_embeddings,
            EMBEDDING_STEPS,
        ),
        partial(
            _fit_linear_candidates,
            "histogram_linear_sweep",
            cluster_shares,
            HISTOGRAM_STEPS,
        ),
        partial(
            _fit_forest_candidates,
            "histogram_forest_sweep",
            cluster_shares,
            sorted(forest_sizes),
            seed,
        ),
    )
    candidates = list(chain.from_iterable(sweep_results))
    outputs.write(
        "candidates",
        create_small_dataframe(
            spark, [candidate.figures for candidate in candidates], CANDIDATE_SCHEMA
        ),
    )
    valid_candidates = [
        candidate for candidate in candidates if candidate.rmse is not None
    ]
    if not valid_candidates:
        empty_predictions = create_small_dataframe(
            spark,
            [],
            f"review_id bigint, label double, prediction double, {CANDIDATE_SCHEMA}",
        )
        return outputs.write("predictions", empty_predictions)

    best_candidate = min(
        valid_candidates, key=lambda candidate: round(candidate.rmse, TIE_DECIMALS)
    )
    model = save_model(outputs, data, **best_candidate.tables())
    predictions = _predict(
        spark, model, best_candidate.model_name, num_clusters
    ).select("review_id", "prediction")
    reviews = with_split(read_table(spark, data, "reviews")).select(
        "review_id", "label"
    )
    field_values = zip(to_struct_type(CANDIDATE_SCHEMA), best_candidate.figures)
    candidate_columns = {
        field.name: F.lit(value).cast(field.dataType) for field, value in field_values
    }
    return outputs.write(
        "predictions",
        reviews.join(predictions, "review_id", "left").withColumns(candidate_columns),
    )


def _build_representations(
    outputs: Outputs, data: Data, cutoff_year: int, num_clusters: int
) -> list[Representation]:
    """Build raw TF-IDF, L2-normalized TF-IDF, mean embeddings and cluster shares with a common validation set."""
    spark = outputs.spark
    tfidf = steps.materialize_tfidf_sets(outputs, data, cutoff_year, reuse=False)
    frequencies = spark.read.parquet(outputs.path("document_frequencies"))
    tfidf_dependencies = {
        "stop_words": read_table(spark, data, "stop_words"),
        "document_frequencies": frequencies,
    }
    vectors = write_vocabulary_vectors(outputs, data)
    clusters = read_table(spark, data, "word_clusters")
    documents = materialize_table(
        steps.read_train_and_validation_documents(spark, data, cutoff_year)
    )
    mean_embeddings = build_embedding_features(documents, vectors)
    cluster_shares = compute_cluster_shares(documents, clusters, num_clusters)
    mean_embeddings = materialize_table(mean_embeddings)
    cluster_shares = materialize_table(cluster_shares)
    common_review_ids = materialize_table(
        filter_validation(mean_embeddings)
        .select("review_id")
        .join(cluster_shares, "review_id", "left_semi")
    )

    def restrict_validation_set(examples: DataFrame) -> DataFrame:
        return filter_train(examples).unionByName(
            filter_validation(examples).join(
                common_review_ids, "review_id", "left_semi"
            )
        )

    return [
        Representation(
            "raw_tfidf", restrict_validation_set(tfidf), HASH_WIDTH, tfidf_dependencies
        ),
        Representation(
            "tfidf",
            normalize_features(restrict_validation_set(tfidf), p=2.0),
            HASH_WIDTH,
            tfidf_dependencies,
        ),
        Representation(
            "embedding",
            restrict_validation_set(mean_embeddings),
            get_vector_size(vectors),
            {"word_vectors": vectors},
        ),
        Representation(
            "histogram",
            restrict_validation_set(cluster_shares),
            num_clusters,
            {"word_clusters": clusters},
        ),
    ]


def _fit_linear_candidates(
    sweep: str,
    features: Representation,
    step_sizes: Sequence[float],
    max_iterations: int = DESCENT_ITERATIONS,
) -> list[Candidate]:
    def build_model_tables(fit: LinearFit) -> dict[str, DataFrame]:
        weights = fit.weight_table(features.examples.sparkSession, features.model_name)
        return {**features.needs, "linear_weights": weights}

    return [
        Candidate(
            fit.n_validation,
            sweep,
            fit.run.step,
            fit.figures[-1],
            features.model_name,
            partial(build_model_tables, fit),
        )
        for fit in fit_steps(
            features.examples, features.width, step_sizes, max_iterations
        )
    ]


def _fit_forest_candidates(
    sweep: str, features: Representation, sizes: Sequence[int], seed: int
) -> list[Candidate]:
    nodes, metrics = fit_forest_sizes(features.examples, features.width, sizes, seed)

    def build_model_tables(num_trees: int) -> dict[str, DataFrame]:
        return {
            **features.needs,
            "forest_nodes": steps.to_forest_table(
                nodes.filter(F.col("tree_id") < num_trees)
            ),
        }

    return [
        Candidate(
            row.n_validation,
            sweep,
            row.num_trees,
            row.rmse,
            "forest",
            partial(build_model_tables, row.num_trees),
        )
        for row in metrics.collect()
    ]


def _predict(
    spark: SparkSession, model: Inputs, model_name: str, num_clusters: int
) -> DataFrame:
    documents = steps.read_review_documents(spark, model)
    match model_name:
        case "raw_tfidf":
            counts = term_counts(steps.read_content_documents(spark, model))
            tfidf = compute_tfidf(
                counts, read_table(spark, model, "document_frequencies")
            )
            return predict_from_features(
                tfidf, steps.read_model_weights(spark, model, model_name), HASH_WIDTH
            )
        case "tfidf":
            return tfidf_predictions(
                spark, model, steps.read_content_documents(spark, model)
            )
        case "embedding":
            return predict_from_words(
                documents, steps.compute_embedding_word_scores(spark, model)
            )
        case "histogram":
            return predict_from_words(
                documents, steps.compute_histogram_word_scores(spark, model)
            )
        case _:
            cluster_shares = compute_cluster_shares(
                documents, read_table(spark, model, "word_clusters"), num_clusters
            )
            return predict_forest(
                cluster_shares, steps.read_forest(spark, model), num_clusters
            )
