"""Fully distributed connected components using alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.runtime.scratch import materialize_table

EDGE_SCHEMA = "child bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Update edges (`child` > `parent`) until each node points directly to the smallest node in its component.

    The smallest node has no row of its own. The edge count never increases, and the number of iterations is
    logarithmic in the length of the longest path.
    """
    while True:
        parents = edges.groupBy("child").agg(F.collect_set("parent").alias("parents"))
        edges = add_salt(
            materialize_table(parents.mapInArrow(_merge_parents, EDGE_SCHEMA)), "child"
        )
        unconverged = materialize_table(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.drop("salt")
        with_grandparents = join_salted(edges, unconverged, ["parent"], "left")
        edges = with_grandparents.select(
            "child", F.coalesce("grandparent", "parent").alias("parent")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to a minimal set of edges, from each node to the smallest node in its component.

    Each node has at most one parent per output batch, regardless of its degree in the input.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"child": nodes[children], "parent": nodes[roots[children]]})


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        children = np.repeat(
            batch["child"].to_numpy(), batch["parents"].value_lengths().to_numpy()
        )
        yield build_star_edges(children, batch["parents"].flatten().to_numpy())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children, each with its smallest parent."""
    as_child = edges.select(F.col("child").alias("node"), "parent")
    as_parent = edges.select(F.col("parent").alias("node"), "salt")
    grouped = as_child.unionByName(as_parent, allowMissingColumns=True).groupBy("node")
    nodes = grouped.agg(
        F.count("parent").alias("n_parents"),
        F.min("parent").alias("grandparent"),
        collect_salts(),
    )
    is_internal = (F.col("n_parents") == 1) & F.col("salts").isNotNull()
    unconverged = nodes.filter(is_internal | (F.col("n_parents") > 1))
    return unconverged.select(F.col("node").alias("parent"), "grandparent", "salts")
