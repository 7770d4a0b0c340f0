"""Jobs that cluster word vectors and summarise the resulting clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.models.kmeans import (
    Clustering,
    assign_to_centres,
    best_clustering,
    fit_kmeans,
    refine_centres,
)
from stargauge.operators.clusters import (
    compute_cohesion,
    preview_member_lists,
    build_member_lists,
)
from stargauge.operators.embeddings import compute_mean_embeddings
from stargauge.operators.ranking import add_sorted_row_index
from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.operators.vocabulary import filter_to_used_words
from stargauge.plans.steps import read_review_documents, materialize_token_corpus
from stargauge.registry import job
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.scratch import checkpoint_table
from stargauge.runtime.sizing import spread
from stargauge.settings import (
    KMEANS_ITERATIONS,
    KMEANS_STARTS,
    NUM_CLUSTERS,
    SEED,
    TIE_DECIMALS,
)
from stargauge.sources.inputs import Data, read_table
from stargauge.sources.outputs import Outputs

PREVIEW_CLUSTERS = 10


def write_vocabulary_vectors(outputs: Outputs, data: Data) -> DataFrame:
    """Filter the stored word vectors to the token corpus's vocabulary and write them to `vocabulary_vectors`."""
    vectors = filter_to_used_words(
        read_table(outputs.spark, data, "word_vectors"),
        materialize_token_corpus(outputs, data),
    )
    return outputs.write("vocabulary_vectors", vectors)


def build_cluster_table(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Assign each point to its nearest fitted centre and return (word, cluster_index, sq_distance)."""
    assignments = assign_to_centres(points, clustering.centres)
    return assignments.select(
        "word", F.col("centre_id").cast("int").alias("cluster_index"), "sq_distance"
    )


@job
def vocabulary_clustering(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_clusters: int = NUM_CLUSTERS,
    starts: int = KMEANS_STARTS,
    max_iterations: int = KMEANS_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the corpus's words by their vectors, keeping the best of several k-means runs.

    Words are not weighted by frequency. Writes `token_corpus`, `vocabulary_vectors`,
    `word_clusters`, and `cluster_preview` with the words of ten clusters.
    """
    outputs = Outputs(spark, output)
    points = spread(write_vocabulary_vectors(outputs, data), "word")
    clustering = best_clustering(
        fit_kmeans(points, num_clusters, starts, max_iterations, seed)
    )
    word_clusters = outputs.write(
        "word_clusters", build_cluster_table(points, clustering)
    )
    outputs.write(
        "cluster_preview", preview_member_lists(word_clusters, PREVIEW_CLUSTERS)
    )
    return word_clusters


@job
def fit_cluster_centres(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_clusters: int = NUM_CLUSTERS,
    starts: int = KMEANS_STARTS,
    max_iterations: int = KMEANS_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means on all stored word vectors and return each cluster's centre, size and sum of squared errors.

    Writes `kmeans_starts` with the cost of every run, and `cluster_centres` from the best run.
    """
    outputs = Outputs(spark, output)
    points = _read_all_points(spark, data)
    clusterings = fit_kmeans(points, num_clusters, starts, max_iterations, seed)
    costs = [
        (run_index, clustering.cost, clustering.iterations)
        for run_index, clustering in enumerate(clusterings)
    ]
    outputs.write(
        "kmeans_starts",
        create_small_dataframe(spark, costs, "start int, cost double, iterations int"),
    )
    centres = outputs.write("cluster_centres", best_clustering(clusterings).centres)
    cluster_stats = (
        assign_to_centres(points, centres)
        .groupBy("centre_id")
        .agg(F.count("*").alias("n_words"), F.sum("sq_distance").alias("sq_error"))
    )
    cluster_index = F.col("centre_id").cast("int").alias("cluster_index")
    return centres.join(cluster_stats, "centre_id").select(
        cluster_index, "centre", "n_words", "sq_error"
    )


@job
def refine_cluster_centres(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    max_iterations: int = KMEANS_ITERATIONS,
) -> DataFrame:
    """Warm-start k-means from the stored centres, so that cluster ids remain stable.

    Writes `refined_centres`, and the same tables as `assign_word_clusters` using those centres.
    """
    outputs = Outputs(spark, output)
    points = _read_all_points(spark, data)
    refined = refine_centres(
        points, read_table(spark, data, "cluster_centres"), max_iterations, TIE_DECIMALS
    )
    centres = outputs.write("refined_centres", refined.centres)
    return _write_assignment(outputs, points, centres)


@job
def assign_word_clusters(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Assign every word of the stored embedding to its nearest stored centre.

    Writes `word_centres` and `word_clusters`. The latter is read by the histogram jobs and indexes centres in id order.
    """
    centres = read_table(spark, data, "cluster_centres")
    return _write_assignment(
        Outputs(spark, output), _read_all_points(spark, data), centres
    )


@job
def cluster_members(spark: SparkSession, data: Data) -> DataFrame:
    """List all words in each stored cluster."""
    return build_member_lists(read_table(spark, data, "word_clusters"))


@job
def preview_clusters(
    spark: SparkSession, data: Data, *, top: int = PREVIEW_CLUSTERS
) -> DataFrame:
    """Preview the stored clustering by listing the words in the first `top` clusters."""
    return preview_member_lists(read_table(spark, data, "word_clusters"), top)


@job
def cluster_cohesion(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each stored cluster's cohesion (sum of squared errors) and find the word nearest its centroid."""
    return compute_cohesion(
        read_table(spark, data, "word_clusters"),
        read_table(spark, data, "word_vectors"),
    )


@job
def discover_review_themes(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_themes: int = 100,
    starts: int = KMEANS_STARTS,
    max_iterations: int = KMEANS_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all reviews into themes by k-means on their mean word vectors, and report each theme's mean rating.

    Writes `themes` with each theme's centre, size and mean rating, and `review_themes` with the assignments.
    """
    outputs = Outputs(spark, output)
    documents = read_review_documents(spark, data, "label")
    embeddings = checkpoint_table(
        compute_mean_embeddings(documents, read_table(spark, data, "word_vectors"))
    )
    points = embeddings.selectExpr("review_id AS word", "embedding AS vector")
    centres = best_clustering(
        fit_kmeans(points, num_themes, starts, max_iterations, seed)
    ).centres
    theme = F.col("centre_id").cast("int").alias("theme")
    assignments = assign_to_centres(points, centres).select(
        F.col("word").alias("review_id"), theme, "sq_distance"
    )
    review_themes = outputs.write(
        "review_themes", embeddings.drop("embedding").join(assignments, "review_id")
    )
    theme_stats = review_themes.groupBy("theme").agg(
        F.count("*").alias("theme_size"), F.avg("label").alias("theme_rating")
    )
    theme_summary = (
        centres.select(theme, "centre")
        .join(theme_stats, "theme", "left")
        .fillna(0, "theme_size")
    )
    themes = F.broadcast(outputs.write("themes", theme_summary).drop("centre"))
    return review_themes.join(themes, "theme").select(
        "review_id", "n_known", "theme", "sq_distance", *themes.columns[1:]
    )


def _write_assignment(
    outputs: Outputs, points: DataFrame, centres: DataFrame
) -> DataFrame:
    assignments = outputs.write(
        "word_centres", assign_to_centres(points, centres, TIE_DECIMALS)
    )
    salted_words = add_salt(assignments, "word")
    cluster_indices = add_sorted_row_index(
        centres.select("centre_id"), ["centre_id"], "cluster_index"
    )
    centre_lookup = (
        salted_words.groupBy("centre_id")
        .agg(collect_salts())
        .join(cluster_indices, "centre_id")
    )
    word_clusters = join_salted(salted_words, centre_lookup, ["centre_id"])
    outputs.write(
        "word_clusters",
        word_clusters.select("word", F.col("cluster_index").cast("int")),
    )
    return assignments


def _read_all_points(spark: SparkSession, data: Data) -> DataFrame:
    return spread(read_table(spark, data, "word_vectors"), "word")
