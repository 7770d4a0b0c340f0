"""Tests for random forest training against brute-force reference results and MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from stargauge.models import binning, forest_training
from stargauge.models.examples import FeatureRows, with_plain_features
from stargauge.models.forest import feature_importances, predict_forest
from stargauge.models.forest_training import fit_forest
from stargauge.operators.embeddings import build_embedding_features
from stargauge.operators.holdout import filter_train, filter_validation
from stargauge.plans import diagnostics, forests, scoring
from stargauge.plans.steps import (
    build_histogram_examples,
    read_train_and_validation_documents,
)
from stargauge.runtime.arrays import counts_to_offsets, to_sparse_vectors
from stargauge.sources.inputs import Inputs, read_table
from tests import brute_force
from tests.tables import write_tables


def create_labelled_df(spark, vectors, labels):
    rows = [
        (review_id, float(label), vector)
        for review_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    return spark.createDataFrame(rows, ["review_id", "label", "features"])


def fit_mllib_forest(examples_df):
    """Fit a 100-tree MLlib forest and return the model, training RMSE and validation RMSE."""
    model = RandomForestRegressor(numTrees=100, maxDepth=4, maxBins=32, seed=1).fit(
        filter_train(examples_df)
    )
    split_dfs = filter_train(examples_df), filter_validation(examples_df)
    return model, *(
        RegressionEvaluator().evaluate(model.transform(split_df))
        for split_df in split_dfs
    )


@pytest.fixture(scope="module")
def mllib_on_histograms(spark, larger_data):
    return fit_mllib_forest(build_histogram_examples(spark, larger_data, 2014, 2000))


def test_histogram_forest_rmse_matches_mllib(spark, larger_data, mllib_on_histograms):
    _, _, expected = mllib_on_histograms
    train, validation = brute_force.histogram_examples(larger_data).split()
    small_forest, large_forest = sorted(
        forests.histogram_forest_sweep(spark, larger_data, sizes=(10, 100)).collect()
    )
    assert large_forest[:3] == (100, len(train.y), len(validation.y))
    assert large_forest.rmse == pytest.approx(expected, rel=0.02)
    assert small_forest.rmse == pytest.approx(expected, rel=0.04)
    assert large_forest.rmse < np.sqrt(np.mean((validation.y - train.y.mean()) ** 2))


def test_embedding_forest_rmse_matches_mllib(spark, larger_data):
    vectors_df = read_table(spark, larger_data, "word_vectors")
    _, _, expected = fit_mllib_forest(
        build_embedding_features(
            read_train_and_validation_documents(spark, larger_data, 2014), vectors_df
        )
    )
    [row] = forests.embedding_forest_sweep(spark, larger_data, sizes=(100,)).collect()
    assert row.rmse == pytest.approx(expected, rel=0.02)


def test_feature_importances_match_mllib(spark, larger_data, mllib_on_histograms):
    expected = mllib_on_histograms[0].featureImportances.toArray()
    rows = forests.forest_cluster_importance(spark, larger_data).collect()
    importances = np.zeros(2000)
    importances[[row.cluster_index for row in rows]] = [row.importance for row in rows]
    assert importances.sum() == pytest.approx(1) and importances.min() == 0
    assert (
        importances @ expected / np.linalg.norm(importances) / np.linalg.norm(expected)
        > 0.95
    )
    assert (
        sum(row.n_words for row in rows)
        == read_table(spark, larger_data, "word_clusters").count()
    )


def test_exported_forest_is_valid_and_matches_fitted_rmse(
    spark, larger_data, mllib_on_histograms, tmp_path
):
    nodes = [
        row.asDict()
        for row in forests.fit_histogram_forest(spark, larger_data, tmp_path).collect()
    ]
    train, validation = brute_force.histogram_examples(larger_data).split()
    nodes_by_id = {node["node_id"]: node for node in nodes}
    internal_nodes = [node for node in nodes if node["leaf_value"] is None]
    assert len(nodes_by_id) == len(nodes) == 100 + 2 * len(internal_nodes)
    assert max(node["node_depth"] for node in nodes) == 4
    for node in internal_nodes:
        for child in nodes_by_id[node["left_id"]], nodes_by_id[node["right_id"]]:
            assert (child["tree_id"], child["node_depth"]) == (
                node["tree_id"],
                node["node_depth"] + 1,
            )

    def compute_rmse(examples):
        return np.sqrt(
            np.mean(
                (brute_force.predict_with_forest(nodes, examples) - examples.y) ** 2
            )
        )

    assert compute_rmse(train) == pytest.approx(mllib_on_histograms[1], rel=0.02)
    reloaded_inputs = Inputs(larger_data, {"forest_nodes": f"{tmp_path}/forest_nodes"})
    reloaded_metrics = max(
        diagnostics.forest_rmse_by_tree_count(spark, reloaded_inputs).collect()
    )
    assert reloaded_metrics.rmse == pytest.approx(compute_rmse(validation))
    [fitted_metrics] = forests.histogram_forest_sweep(
        spark, larger_data, sizes=(100,)
    ).collect()
    assert fitted_metrics.rmse == pytest.approx(compute_rmse(validation))


def test_fitted_forest_is_independent_of_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 4, (200, 9)) * (rng.random((200, 9)) < 0.5)
    train_df = create_labelled_df(
        spark, map(Vectors.dense, x), x[:, 0] + rng.integers(0, 2, 200)
    )
    single_partition_nodes = fit_forest(train_df.coalesce(1), 9, num_trees=12).collect()
    monkeypatch.setattr(forest_training, "MIN_ROWS_PER_TASK", 100)
    assert (
        fit_forest(train_df.repartition(7), 9, num_trees=12).collect()
        == single_partition_nodes
    )


def test_fits_step_function_exactly_from_dense_and_sparse_vectors(spark):
    values = [-1.0, 0.0, 0.0, 2.0, 3.0] * 40
    vectors = [
        Vectors.dense([value]) if value else Vectors.sparse(1, {}) for value in values
    ]
    vectors[3::10] = [Vectors.sparse(1, {0: 2.0})] * 20
    train_df = create_labelled_df(
        spark, vectors, [{-1: 1, 0: 4, 2: 2, 3: 2}[value] for value in values]
    )
    nodes_df = fit_forest(train_df, 1, num_trees=5)
    assert nodes_df.count() == 5 * 5
    assert all(
        row.prediction == row.label
        for row in predict_forest(train_df, nodes_df, 1).collect()
    )


@pytest.mark.parametrize("labels", [[4.1], [4.1] * 30], ids=["one_row", "equal_labels"])
def test_constant_labels_yield_single_leaf_trees(spark, labels):
    nodes_df = fit_forest(
        create_labelled_df(spark, (Vectors.dense([i]) for i in range(30)), labels),
        1,
        num_trees=20,
    )
    assert [row.leaf_value for row in nodes_df.collect()] == [4.1] * 20
    assert feature_importances(nodes_df).collect() == []


def test_handles_empty_train_or_validation_split(spark, awkward_data):
    assert (
        forests.fit_histogram_forest(spark, awkward_data, cutoff_year=1).collect() == []
    )
    importances = forests.forest_cluster_importance(
        spark, awkward_data, cutoff_year=1
    ).collect()
    assert {row.importance for row in importances} == {0.0}
    for cutoff_year in 1, 10_000:
        [row] = forests.histogram_forest_sweep(
            spark, awkward_data, sizes=(3,), cutoff_year=cutoff_year
        ).collect()
        assert row.rmse is None and 0 in (row.n_train, row.n_validation)


def test_kmeans_cost_decreases_with_cluster_count(spark, awkward_data):
    rows = sorted(
        forests.cluster_count_sweep(
            spark, awkward_data, cluster_counts=(2, 5, 50), num_trees=10
        ).collect()
    )
    word_counts = brute_force.count_corpus_words(awkward_data)
    vectors = {
        word: vector
        for word, vector in brute_force.word_vectors(awkward_data).items()
        if word in word_counts
    }
    train, validation = brute_force.build_embedding_examples(
        awkward_data, vectors
    ).split()
    assert {row[1:4] for row in rows} == {
        (len(vectors), len(train.y), len(validation.y))
    }
    assert rows[0].cost > rows[1].cost > rows[2].cost == 0
    assert all(row.rmse > 0 for row in rows)


def test_truncated_forest_matches_forest_fitted_at_same_depth(
    spark, awkward_data, monkeypatch
):
    rows = sorted(
        forests.forest_depth_bins_sweep(
            spark, awkward_data, depths=(1, 3, 8), num_trees=10
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (depth, bins) for depth in (1, 3, 8) for bins in (8, 32)
    ]
    assert rows[0].train_rmse > rows[2].train_rmse > rows[4].train_rmse
    monkeypatch.setattr(forest_training, "CELLS_PER_TASK", 100)
    direct_fit = forests.histogram_forest_sweep(
        spark, awkward_data, sizes=(10,), max_depth=3, max_bins=8
    ).first()
    assert direct_fit[1:] == pytest.approx(
        (rows[2].n_train, rows[2].n_validation, rows[2].validation_rmse)
    )


def test_malformed_trees_are_reported_and_skipped_for_affected_rows(
    spark, tmp_path, caplog
):
    null_split_fields = None, None, None, None
    nodes = [(1, 1, 0, 7, 0.5, 2, 99, None), (2, 1, 1, *null_split_fields, 2.0)]
    nodes += [(3, 2, 0, None, 0.5, 4, 4, None), (4, 2, 1, *null_split_fields, 100.0)]
    nodes += [(5, 3, 0, 7, 0.0, 6, None, None), (6, 3, 1, *null_split_fields, 4.0)]
    reviews = [
        (review_id, None, None, text, None)
        for review_id, text in enumerate(["cat", "cat dog", "dog"])
    ]
    tables = {
        "reviews": reviews,
        "word_clusters": [("dog", 7), ("cat", 1)],
        "forest_nodes": nodes,
    }
    predictions_df = scoring.score_histogram_forest(
        spark, write_tables(tmp_path, tables), tmp_path
    )
    assert sorted(predictions_df.collect()) == [(0, 3.0), (1, 2.0), (2, None)]
    assert sorted(spark.read.parquet(f"{tmp_path}/damaged_trees").collect()) == [
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert "3 trees are damaged" in caplog.text


def test_skewed_blocks_are_repartitioned_evenly_across_cores(spark):
    blocks_df = spark.range(400, numPartitions=10).filter("id < 40")
    repartitioned_df, n_copies = forest_training._partition_blocks(
        blocks_df, n_rows=400_000, num_trees=100
    )
    assert (n_copies, repartitioned_df.rdd.glom().map(len).collect()) == (1, [10] * 4)


def make_block_with_histograms(depth, labels, num_trees):
    """Return a block of sparse rows, a tree level with random ancestor splits, and histograms computed row by row."""
    rng = np.random.default_rng(depth)
    n_rows = len(labels)
    x = rng.integers(-1, 3, (n_rows, 6))
    bins = binning.Bins(
        np.repeat(np.arange(-1, 6), 4)[3:], np.tile([-1, 0, 1, np.inf], 7)[3:]
    )
    features = to_sparse_vectors(
        6,
        counts_to_offsets(np.count_nonzero(x, axis=1)),
        np.nonzero(x)[1],
        x[x != 0] * 1.0,
    )
    batch = pa.record_batch(
        {"features": features, "label": labels, "row_seed": np.arange(n_rows)}
    )
    [block] = binning.Block.all_in(binning._to_block(batch, bins))
    level = forest_training._LevelContext(
        depth, rng.integers(1, len(bins), (num_trees, 2**depth)), bins, 6, 0
    )
    weights = forest_training._bootstrap_weights(
        np.arange(n_rows, dtype=np.uint64), np.arange(num_trees)
    )
    expected = np.zeros((len(bins), 2, num_trees, 2**depth))
    for (row, tree), weight in np.ndenumerate(weights):
        node_index = 0
        for _ in range(depth):
            split_bin = level.split_bins[tree, node_index]
            node_index = (
                2 * node_index
                + 1
                + int(x[row, bins.features[split_bin]] > bins.edges[split_bin])
            )
        for bin_index in binning.ALL_ROWS_BIN, *bins.of(np.arange(6), x[row]):
            expected[bin_index, :, tree, node_index + 1 - 2**depth] += (
                weight,
                weight * labels[row],
            )
    return block, level, expected[bins.listed]


@pytest.mark.parametrize("n_labels", [1, 5, 900])
def test_histograms_aggregated_by_label_match_reference(monkeypatch, n_labels):
    monkeypatch.setattr(forest_training, "NODES_AT_ONCE", 8)
    block, level, expected = make_block_with_histograms(
        2, np.arange(900) % n_labels / 8, num_trees=5
    )
    histograms = np.zeros_like(expected)
    forest_training._add_block(histograms, block, np.arange(5), level)
    np.testing.assert_array_equal(histograms, expected)


def test_dense_vectors_convert_to_arrow_without_null_indices(spark):
    vectors = [
        Vectors.dense([1.0, 2.0]),
        Vectors.sparse(2, {}),
        Vectors.sparse(2, {1: 3.0}),
    ]
    [batch] = (
        with_plain_features(create_labelled_df(spark, vectors, [1, 2, 3]))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    assert batch["features"].field("indices").null_count == 0
    assert FeatureRows.of(batch).dense(slice(0, 3), 2).tolist() == [
        [1, 2],
        [0, 0],
        [0, 3],
    ]


@pytest.mark.parametrize("num_trees", [1, 3])
def test_scatter_add_matches_reference_histograms_at_deep_levels(num_trees):
    block, level, expected = make_block_with_histograms(
        7, np.arange(300) % 5 / 8, num_trees
    )
    histograms = forest_training._empty_histograms(num_trees, level)
    for _ in range(2):
        forest_training._scatter_block(histograms, block, np.arange(num_trees), level)
    np.testing.assert_array_equal(histograms, 2 * expected)
