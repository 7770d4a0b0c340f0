"""Inference and evaluation for a regression forest stored as a table of nodes.

A split routes a row to `left_id` if its value at `feature_index` is at most `threshold`, and to `right_id`
otherwise. A leaf has only a `leaf_value`. Roots have depth 0, and node ids are unique across trees.
Traversal fails at a split with no feature or threshold, or whose selected child is null or missing. That tree is
then excluded from that row's prediction. A forest too large to broadcast is applied one group of trees at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.models.examples import FeatureRows, with_plain_features
from stargauge.runtime.arrays import (
    counts_to_offsets,
    row_chunks,
    create_small_dataframe,
    to_lists,
    to_matrix,
)
from stargauge.runtime.scratch import broadcasted, materialize_table
from stargauge.runtime.sizing import get_broadcast_limit
from stargauge.runtime.summation import Totals, sum_arrays

ERRORS_SCHEMA = "num_trees int, n_validation bigint, rmse double"
NODE_BYTES = 128

# Number of (row, tree) traversals per vectorised batch, small enough to fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 1 << 13

Forest = dict[str, np.ndarray]


def predict_forest(df: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Replace `features` with `prediction`, the mean leaf value across trees. An empty forest returns no rows."""
    spark = df.sparkSession
    passthrough_cols = df.drop("features").columns
    rows = _init_leaf_stats(with_plain_features(df, *passthrough_cols))
    *leading_groups, last_group = _group_trees_for_broadcast(nodes)
    for group in leading_groups:
        with broadcasted(spark, _as_arrays(group)) as forest_bc:
            rows = materialize_table(_update_leaf_stats(rows, forest_bc, width))
    rows = _update_leaf_stats(
        rows, spark.sparkContext.broadcast(_as_arrays(last_group)), width, "features"
    )
    count, total, low, high = (F.col("tally")[i] for i in range(4))
    # Clamp the mean so floating-point error cannot push it outside the range of the leaf values.
    return rows.select(
        *passthrough_cols,
        F.when(count > 0, F.least(F.greatest(total / count, low), high)).alias(
            "prediction"
        )
    )


def rmse_by_tree_count(
    validation_df: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Compute the RMSE of the first 1, 2, ... trees on (label, features) rows, in one pass per group of trees."""
    rows = _init_leaf_stats(with_plain_features(validation_df, "label"))
    groups = _group_trees_for_broadcast(nodes)
    sums = []
    for group in groups:
        with broadcasted(rows.sparkSession, _as_arrays(group)) as forest_bc:
            sums.append(_error_sums(rows, forest_bc, width))
            if group is not groups[-1]:
                rows = materialize_table(_update_leaf_stats(rows, forest_bc, width))
    errors = [
        (num_trees, int(n_rows), np.sqrt(sse / n_predicted) if n_predicted else None)
        for num_trees, (n_rows, n_predicted, sse) in enumerate(np.hstack(sums).T, 1)
    ]
    return create_small_dataframe(rows.sparkSession, errors, ERRORS_SCHEMA)


def damaged_trees(nodes: DataFrame) -> DataFrame:
    """Return (tree_id, n_incomplete, n_missing) for trees with null split fields or dangling child references."""
    splits = nodes.filter(F.col("leaf_value").isNull())
    null_checks = (
        F.col(name).isNull()
        for name in ("feature_index", "threshold", "left_id", "right_id")
    )
    incomplete = splits.filter(F.greatest(*null_checks)).select(
        "tree_id", F.lit(True).alias("is_incomplete")
    )
    children = splits.select(
        "tree_id",
        F.explode(F.array_compact(F.array("left_id", "right_id"))).alias("node_id"),
    )
    missing = children.join(
        nodes.select("tree_id", "node_id"), ["tree_id", "node_id"], "left_anti"
    )
    errors = incomplete.union(missing.select("tree_id", F.lit(False))).groupBy(
        "tree_id"
    )
    is_incomplete = F.col("is_incomplete")
    return errors.agg(
        F.count_if(is_incomplete).alias("n_incomplete"),
        F.count_if(~is_incomplete).alias("n_missing"),
    )


def feature_importances(nodes: DataFrame) -> DataFrame:
    """Return (feature_index, importance): `gain` normalised per tree and averaged over trees with splits."""
    splits = nodes.filter(F.col("gain") > 0)
    n_trees = splits.agg(F.count_distinct("tree_id")).scalar()
    gain_fraction = F.col("gain") / F.sum("gain").over(Window.partitionBy("tree_id"))
    contributions = splits.withColumn("share", gain_fraction / n_trees)
    return contributions.groupBy("feature_index").agg(
        F.sum("share").alias("importance")
    )


def _group_trees_for_broadcast(nodes: DataFrame) -> list[DataFrame]:
    """Group whole trees by id range. A group may exceed the broadcast limit by less than one tree."""
    tree_sizes = nodes.groupBy("tree_id").count().toArrow().sort_by("tree_id")
    group_ids = (
        counts_to_offsets(tree_sizes["count"].to_numpy())[:-1]
        * NODE_BYTES
        // max(1, get_broadcast_limit(nodes.sparkSession))
    )
    groups = np.split(
        tree_sizes["tree_id"].to_numpy(), np.flatnonzero(np.diff(group_ids)) + 1
    )
    return [
        nodes.filter(F.col("tree_id").between(int(ids[0]), int(ids[-1])))
        for ids in groups
        if len(ids)
    ] or [nodes]


def _as_arrays(nodes: DataFrame) -> Forest:
    """Collect nodes into arrays sorted by tree, replacing ids with indices. Leaves and broken links self-loop."""
    table = nodes.toArrow().sort_by("tree_id")
    node_ids = table["node_id"].combine_chunks()
    node_indices = pa.array(np.arange(table.num_rows))
    has_condition = pc.and_(
        table["feature_index"].is_valid(), table["threshold"].is_valid()
    )
    is_split = pc.and_(has_condition, table["leaf_value"].is_null())
    children = [
        pc.coalesce(
            pc.if_else(is_split, pc.index_in(table[child_col], node_ids), None),
            node_indices,
        ).to_numpy()
        for child_col in ("left_id", "right_id")
    ]
    return {
        "roots": np.flatnonzero(table["node_depth"].to_numpy() == 0),
        "depth": table["node_depth"].to_numpy().max(initial=0),
        "features": pc.fill_null(table["feature_index"], -1).to_numpy(),
        "thresholds": pc.fill_null(table["threshold"], -np.inf).to_numpy(),
        "children": np.column_stack(children).ravel(),
        "values": pc.fill_null(table["leaf_value"], np.nan).to_numpy(),
    }


def _leaf_values(
    rows: FeatureRows, forest: Forest, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each row chunk with its leaf values by row and tree, using NaN where traversal fails."""
    if not len(forest["roots"]):
        return
    # Pad with a zero column for nodes that have no feature.
    width = max(width, forest["features"].max() + 1) + 1
    for chunk in row_chunks(len(rows), width + len(forest["roots"])):
        matrix = rows.dense(chunk, width)
        values = np.empty((len(matrix), len(forest["roots"])))
        for batch in row_chunks(*values.shape, TRAVERSAL_BATCH_SIZE):
            offsets = np.arange(batch.start, batch.stop)[:, None] * width
            nodes = forest["roots"]
            for _ in range(forest["depth"]):
                goes_right = matrix.take(
                    offsets + forest["features"].take(nodes)
                ) > forest["thresholds"].take(nodes)
                nodes = forest["children"].take(2 * nodes + goes_right)
            values[batch] = forest["values"].take(nodes)
        yield chunk, values


def _init_leaf_stats(df: DataFrame) -> DataFrame:
    """Initialise `tally`, the running count, sum, min and max of each row's leaf values."""
    return df.withColumn("tally", F.lit([0.0, 0.0, float("inf"), float("-inf")]))


def _update_leaf_stats(
    df: DataFrame, forest_bc: Broadcast, width: int, *drop_cols: str
) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, values in _leaf_values(
                FeatureRows.of(batch), forest_bc.value, width
            ):
                count, total, low, high = to_matrix(batch["tally"][chunk]).T
                sums = count + np.count_nonzero(
                    ~np.isnan(values), axis=1
                ), total + np.nansum(values, axis=1)
                bounds = np.fmin(low, np.fmin.reduce(values, 1)), np.fmax(
                    high, np.fmax.reduce(values, 1)
                )
                updated = batch[chunk].append_column(
                    "new_tally", to_lists(np.column_stack(sums + bounds))
                )
                yield updated.drop_columns(["tally", *drop_cols])

    schema = (
        df.drop("tally", *drop_cols)
        .withColumn("new_tally", F.lit(None).cast("array<double>"))
        .schema
    )
    return df.mapInArrow(update_partition, schema).withColumnRenamed(
        "new_tally", "tally"
    )


def _error_sums(df: DataFrame, forest_bc: Broadcast, width: int) -> np.ndarray:
    """Return the row count, prediction count and sum of squared errors after each additional tree."""

    def accumulate(batch: pa.RecordBatch, totals: Totals) -> None:
        labels = batch["label"].to_numpy()
        leaf_stats = to_matrix(batch["tally"])
        for chunk, values in _leaf_values(
            FeatureRows.of(batch), forest_bc.value, width
        ):
            counts = leaf_stats[chunk, :1] + np.cumsum(~np.isnan(values), axis=1)
            predictions = (
                leaf_stats[chunk, 1:2] + np.nancumsum(values, axis=1)
            ) / np.maximum(counts, 1)
            n_rows, n_predicted, sse = np.split(totals[0], 3)
            n_rows += len(values)
            n_predicted += np.count_nonzero(counts, axis=0)
            sse += np.sum(
                (predictions - labels[chunk, None]) ** 2, axis=0, where=counts > 0
            )

    return sum_arrays(df, accumulate, 3 * len(forest_bc.value["roots"]))[0].reshape(
        3, len(forest_bc.value["roots"])
    )
