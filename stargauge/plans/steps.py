"""Shared pipeline steps that load inputs as documents, features and stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.linear import embedding_word_scores, histogram_word_scores
from stargauge.operators.histograms import compute_cluster_shares
from stargauge.operators.holdout import filter_train_and_validation, with_split
from stargauge.operators.tfidf import document_frequencies, term_counts, compute_tfidf
from stargauge.operators.tokens import drop_stop_words, tokenized
from stargauge.runtime.scratch import cached
from stargauge.settings import CUTOFF_YEAR
from stargauge.sources.inputs import Data, Inputs, read_table, read_texts
from stargauge.sources.outputs import Outputs


def read_review_documents(
    spark: SparkSession, data: Data, *columns: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Read each review's ID, tokens and requested columns, which may include `review_year`, `label` and `split`."""
    return tokenized(
        with_split(read_texts(spark, data, "reviews"), cutoff_year),
        "review_id",
        *columns
    )


def read_content_documents(
    spark: SparkSession, data: Data, *columns: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Return the documents from `read_review_documents` with stop words removed."""
    documents = read_review_documents(spark, data, *columns, cutoff_year=cutoff_year)
    return drop_stop_words(documents, read_table(spark, data, "stop_words"))


def read_train_and_validation_documents(
    spark: SparkSession, data: Data, cutoff_year: int, *columns: str
) -> DataFrame:
    """Read the ID, split, label and tokens of the training and validation reviews."""
    return filter_train_and_validation(
        read_review_documents(
            spark, data, "split", "label", *columns, cutoff_year=cutoff_year
        )
    )


def read_corpus_documents(spark: SparkSession, data: Data) -> DataFrame:
    """Read the ID and tokens of each document in the unlabelled corpus."""
    return tokenized(read_texts(spark, data, "review_corpus"), "corpus_id")


def build_histogram_examples(
    spark: SparkSession,
    data: Data,
    cutoff_year: int,
    num_clusters: int,
    *columns: str,
    split: str | None = None
) -> DataFrame:
    """Build cluster-share features for the training and validation reviews, or only for `split` if given.

    Reviews with no word assigned to a cluster are dropped.
    """
    documents = read_train_and_validation_documents(spark, data, cutoff_year, *columns)
    if split is not None:
        documents = documents.filter(F.col("split") == split)
    return compute_cluster_shares(
        documents, read_table(spark, data, "word_clusters"), num_clusters
    )


def read_or_compute_frequencies(
    spark: SparkSession, data: Data, counts: DataFrame
) -> DataFrame:
    """Read `document_frequencies` if configured as an input, otherwise compute it from the term counts."""
    if "document_frequencies" in Inputs.of(data).tables:
        return read_table(spark, data, "document_frequencies")
    return document_frequencies(counts)


def with_token_corpus(outputs: Outputs, data: Data, reuse: bool = True) -> Inputs:
    """Return the inputs with `token_corpus`, either as already configured or materialised in the output folder."""
    inputs = Inputs.of(data)
    if reuse and "token_corpus" in inputs.tables:
        return inputs

    def build() -> None:
        outputs.write("token_corpus", read_corpus_documents(outputs.spark, inputs))

    location = outputs.stage(
        "token_corpus", build, [inputs.location("review_corpus")], reuse
    )
    return inputs.with_table("token_corpus", location)


def materialize_token_corpus(
    outputs: Outputs, data: Data, reuse: bool = True
) -> DataFrame:
    """Read `token_corpus`, materialising it with `with_token_corpus` if needed."""
    return read_table(
        outputs.spark, with_token_corpus(outputs, data, reuse), "token_corpus"
    )


def with_tfidf_sets(
    outputs: Outputs, data: Data, cutoff_year: int, reuse: bool = True
) -> Inputs:
    """Return the inputs with `tfidf_sets`, either as already configured or materialised in the output folder.

    Document frequencies are computed over all reviews, including undated and unrated ones, and are also written.
    """
    inputs = Inputs.of(data)
    if reuse and "tfidf_sets" in inputs.tables:
        return inputs

    def build() -> None:
        documents = read_content_documents(
            outputs.spark, inputs, "split", "label", cutoff_year=cutoff_year
        )
        with cached(term_counts(documents)) as counts:
            frequencies = outputs.write(
                "document_frequencies", document_frequencies(counts)
            )
            outputs.write(
                "tfidf_sets",
                compute_tfidf(filter_train_and_validation(counts), frequencies),
                partition_by=["split"],
            )

    sources = [
        inputs.location(name) for name in ("reviews", "stop_words") if inputs.has(name)
    ]
    location = outputs.stage(
        "tfidf_sets", build, sources, reuse, cutoff_year=cutoff_year
    )
    return inputs.with_table("tfidf_sets", location)


def materialize_tfidf_sets(
    outputs: Outputs, data: Data, cutoff_year: int, reuse: bool = True
) -> DataFrame:
    """Read `tfidf_sets`, materialising it with `with_tfidf_sets` if needed."""
    return read_table(
        outputs.spark, with_tfidf_sets(outputs, data, cutoff_year, reuse), "tfidf_sets"
    )


def read_model_weights(spark: SparkSession, data: Data, model_name: str) -> DataFrame:
    """Read the (feature_index, weight) rows of a stored linear model."""
    return (
        read_table(spark, data, "linear_weights")
        .filter(F.col("model_name") == model_name)
        .drop("model_name")
    )


def compute_embedding_word_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score each word with the stored 'embedding' model."""
    return embedding_word_scores(
        read_table(spark, data, "word_vectors"),
        read_model_weights(spark, data, "embedding"),
    )


def compute_histogram_word_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score each word with the stored 'histogram' model."""
    return histogram_word_scores(
        read_table(spark, data, "word_clusters"),
        read_model_weights(spark, data, "histogram"),
    )


def read_forest(spark: SparkSession, data: Data) -> DataFrame:
    """Read the nodes of the stored forest, which uses cluster shares as features."""
    return read_table(spark, data, "forest_nodes").withColumnRenamed(
        "cluster_index", "feature_index"
    )


def to_forest_table(nodes: DataFrame) -> DataFrame:
    """Convert a forest trained on cluster shares to the `forest_nodes` schema that `read_forest` expects."""
    return nodes.drop("gain").withColumnRenamed("feature_index", "cluster_index")
