"""Jobs that fit random forest regressors to predict review ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import TRAIN
from stargauge.models.forest import feature_importances
from stargauge.models.forest_training import fit_forest
from stargauge.models.kmeans import best_clustering, fit_kmeans
from stargauge.models.sweeps import sweep_forest_sizes, sweep_tree_shapes
from stargauge.operators.embeddings import build_embedding_features, get_vector_size
from stargauge.operators.histograms import compute_cluster_shares
from stargauge.plans.clusters import build_cluster_table, write_vocabulary_vectors
from stargauge.plans.steps import (
    to_forest_table,
    build_histogram_examples,
    read_train_and_validation_documents,
)
from stargauge.registry import job
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.concurrency import side_by_side
from stargauge.runtime.scratch import cached
from stargauge.runtime.sizing import spread
from stargauge.settings import (
    CUTOFF_YEAR,
    FOREST_SIZES,
    NUM_CLUSTERS,
    NUM_TREES,
    SEED,
    TREE_BINS,
    TREE_DEPTH,
)
from stargauge.sources.inputs import Data, read_table
from stargauge.sources.outputs import Outputs


@job
def histogram_forest_sweep(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    sizes: tuple[int, ...] = FOREST_SIZES,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Compare forest sizes on word-cluster shares by validation error. Writes `histogram_forest_sweep`."""
    examples = build_histogram_examples(spark, data, cutoff_year, num_clusters)
    results = sweep_forest_sizes(
        examples, num_clusters, sizes, seed, max_depth=max_depth, max_bins=max_bins
    )
    return Outputs(spark, output).write("histogram_forest_sweep", results)


@job
def embedding_forest_sweep(
    spark: SparkSession,
    data: Data,
    *,
    sizes: tuple[int, ...] = FOREST_SIZES,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
    cutoff_year: int = CUTOFF_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Compare forest sizes on mean word vectors by validation error."""
    vectors = read_table(spark, data, "word_vectors")
    examples = build_embedding_features(
        read_train_and_validation_documents(spark, data, cutoff_year), vectors
    )
    return sweep_forest_sizes(
        examples,
        get_vector_size(vectors),
        sizes,
        seed,
        max_depth=max_depth,
        max_bins=max_bins,
    )


@job
def fit_histogram_forest(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_trees: int = NUM_TREES,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Train a forest on word-cluster shares. Writes `forest_nodes`, the table that scoring jobs read."""
    with cached(
        build_histogram_examples(spark, data, cutoff_year, num_clusters, split=TRAIN)
    ) as train:
        nodes = fit_forest(train, num_clusters, num_trees, max_depth, max_bins, seed)
    return Outputs(spark, output).write("forest_nodes", to_forest_table(nodes))


@job
def forest_cluster_importance(
    spark: SparkSession,
    data: Data,
    *,
    num_trees: int = NUM_TREES,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Train a forest and return each word cluster's feature importance (its share of the squared error reduction)."""
    with cached(
        build_histogram_examples(spark, data, cutoff_year, num_clusters, split=TRAIN)
    ) as train:
        importances = feature_importances(
            fit_forest(train, num_clusters, num_trees, max_depth, max_bins, seed)
        )
    cluster_sizes = (
        read_table(spark, data, "word_clusters")
        .groupBy("cluster_index")
        .agg(F.count("*").alias("n_words"))
    )
    return cluster_sizes.join(
        importances.toDF("cluster_index", "importance"), "cluster_index", "left"
    ).fillna(0.0)


@job
def cluster_count_sweep(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cluster_counts: tuple[int, ...] = (100, 500, 2000),
    num_trees: int = NUM_TREES,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
    cutoff_year: int = CUTOFF_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Compare numbers of word clusters by their k-means cost and by a forest's validation error."""
    points = spread(write_vocabulary_vectors(Outputs(spark, output), data), "word")
    documents = read_train_and_validation_documents(spark, data, cutoff_year)

    def evaluate_cluster_count(num_clusters: int) -> tuple:
        clustering = best_clustering(fit_kmeans(points, num_clusters, seed=seed))
        with cached(build_cluster_table(points, clustering)) as word_clusters:
            examples = compute_cluster_shares(documents, word_clusters, num_clusters)
            tree_params = {"max_depth": max_depth, "max_bins": max_bins}
            metrics = sweep_forest_sizes(
                examples, num_clusters, [num_trees], seed, **tree_params
            ).first()
        return (
            num_clusters,
            points.count(),
            metrics.n_train,
            metrics.n_validation,
            clustering.cost,
            metrics.rmse,
        )

    with cached(points):
        rows = side_by_side(
            spark, *(partial(evaluate_cluster_count, count) for count in cluster_counts)
        )
    schema = "num_clusters int, n_words bigint, n_train bigint, n_validation bigint, cost double, rmse double"
    return create_small_dataframe(spark, rows, schema)


@job
def forest_depth_bins_sweep(
    spark: SparkSession,
    data: Data,
    *,
    depths: tuple[int, ...] = (2, 4, 8),
    bin_counts: tuple[int, ...] = (8, 32),
    num_trees: int = NUM_TREES,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Compare tree depths and bin counts on word-cluster shares, by training and validation error."""
    examples = build_histogram_examples(spark, data, cutoff_year, num_clusters)
    return sweep_tree_shapes(
        examples, num_clusters, depths, bin_counts, num_trees, seed
    )
