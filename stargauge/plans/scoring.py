"""Jobs that predict ratings with stored models. Each ignores input ratings and dates, and writes `predictions`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.forest import damaged_trees, predict_forest
from stargauge.models.linear import predict_from_features, predict_from_words
from stargauge.operators.features import normalize_features
from stargauge.operators.histograms import compute_cluster_shares
from stargauge.operators.tfidf import term_counts, compute_tfidf
from stargauge.operators.tokens import tokenized
from stargauge.plans.steps import (
    read_content_documents,
    compute_embedding_word_scores,
    read_or_compute_frequencies,
    compute_histogram_word_scores,
    read_model_weights,
    read_review_documents,
    read_forest,
)
from stargauge.registry import job
from stargauge.runtime.concurrency import side_by_side
from stargauge.runtime.scratch import cached
from stargauge.settings import HASH_WIDTH, NUM_CLUSTERS
from stargauge.sources.inputs import Data, read_table, read_texts
from stargauge.sources.json_lines import MALFORMED, malformed, parse_lines, records
from stargauge.sources.outputs import Outputs

logger = logging.getLogger(__name__)


def tfidf_predictions(
    spark: SparkSession, data: Data, documents: DataFrame
) -> DataFrame:
    """Score documents with the stored 'tfidf' model on L2-normalized TF-IDF, replacing tokens with `prediction`."""
    counts = term_counts(documents)
    vectors = normalize_features(
        compute_tfidf(counts, read_or_compute_frequencies(spark, data, counts)), p=2.0
    )
    return predict_from_features(
        vectors, read_model_weights(spark, data, "tfidf"), HASH_WIDTH
    )


@job
def score_tfidf_linear(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Predict every review's rating with the stored TF-IDF model. Reviews without content words score 0.

    Frequencies are computed from the scored reviews unless `document_frequencies` is provided as an input.
    """
    return Outputs(spark, output).write(
        "predictions",
        tfidf_predictions(spark, data, read_content_documents(spark, data)),
    )


@job
def score_embedding_linear(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Predict ratings with the stored mean-embedding model for reviews with at least one in-vocabulary word."""
    predictions = predict_from_words(
        read_review_documents(spark, data), compute_embedding_word_scores(spark, data)
    )
    return Outputs(spark, output).write("predictions", predictions)


@job
def score_review_json(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Predict ratings directly from raw JSON lines with the stored histogram model.

    Malformed lines are written to `quarantine`; blank lines are skipped.
    """
    outputs = Outputs(spark, output)
    malformed_line = F.when(F.col("kind") == MALFORMED, F.col("raw_line")).alias(
        "raw_line"
    )
    parsed_lines = parse_lines(read_texts(spark, data, "review_lines"))
    with cached(
        parsed_lines.select(
            "line_id", "file_name", "kind", "review_text", malformed_line
        )
    ) as lines:
        outputs.write(
            "quarantine", malformed(lines).select("line_id", "file_name", "raw_line")
        )
        documents = tokenized(records(lines), "line_id")
        return outputs.write(
            "predictions",
            predict_from_words(documents, compute_histogram_word_scores(spark, data)),
        )


@job
def score_histogram_forest(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Predict ratings with the stored forest for reviews with at least one clustered word.

    Trees with an incomplete node or a missing child are listed in `damaged_trees`, and their count is logged.
    """
    outputs = Outputs(spark, output)
    forest = read_forest(spark, data)

    def report_damaged_trees() -> None:
        if n_damaged := outputs.write("damaged_trees", damaged_trees(forest)).count():
            logger.warning(
                "%d trees are damaged; see %s.",
                n_damaged,
                outputs.path("damaged_trees"),
            )

    def score_reviews() -> DataFrame:
        cluster_shares = compute_cluster_shares(
            read_review_documents(spark, data),
            read_table(spark, data, "word_clusters"),
            num_clusters,
        )
        return outputs.write(
            "predictions",
            predict_forest(cluster_shares.drop("n_known"), forest, num_clusters),
        )

    return side_by_side(spark, score_reviews, report_damaged_trees)[0]
