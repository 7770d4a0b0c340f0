"""Approximate nearest neighbours over a sharded `collisions` index.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one
shard for one block. A task indexes its shard one segment at a time and keeps each query's best neighbours across
segments, so the search windows keep narrowing and it emits at most `k` matches per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.collisions import CollisionIndex, QueryBatch, random_projections
from stargauge.operators.ranking import get_top_k_per_group
from stargauge.runtime.arrays import row_chunks, to_matrix

NEIGHBOURS = 10
PROJECTIONS = 128
SEGMENT_ROWS = 1 << 13
SHARD_ROWS = 1 << 17
QUERY_BLOCK_ROWS = 1 << 16

# Above this many vectors, shard count and shard size grow at the same rate until shards reach their size limit.
SINGLE_SHARD_ROWS = 1 << 11
# Approximate limit on the total vector components in a shard or block, regardless of dimensionality.
TILE_COMPONENTS = 1 << 23
# Larger components would overflow a squared distance.
MAX_COMPONENT_VALUE = 1e150

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    projections: int = PROJECTIONS,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    seed: int = 0,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Find each query's approximate `k` nearest vectors: `query_id`, one-based `rank`, `vec_id` and distance `score`.

    Both inputs have `vec_id` and `embedding`. Distances are Euclidean, in double precision, with ties broken by the
    smaller id. A query never matches its own id and is only compared with vectors of the same dimension. Rows are
    ignored if their id is null, or their vector is null, empty, zero or has a null or non-finite component. Rows
    that share an id are deduplicated, keeping the minimum distance.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_shards = _choose_partition_count(vectors, shard_rows, SINGLE_SHARD_ROWS)
    n_blocks = _choose_partition_count(queries, query_block_rows)
    tile_keys = ["width", "shard", "block"]
    vector_df = vectors.withColumn("shard", _hash_partition_id(n_shards)).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    query_df = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    search = partial(
        _search_tile, k=k, projections=projections, seed=seed, segment_rows=segment_rows
    )
    tiles = vector_df.groupBy(tile_keys).cogroup(query_df.groupBy(tile_keys))
    matches = tiles.applyInArrow(
        lambda shard, block: search(shard, block), MATCH_SCHEMA
    )
    top_matches = get_top_k_per_group(matches, "query_id", -F.col("score"), "vec_id", k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding",
        lambda component: F.abs(component.cast("double")) < MAX_COMPONENT_VALUE,
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    columns = F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias(
        "vector"
    )
    return df.filter(is_valid).select(*columns, F.size("embedding").alias("width"))


def _choose_partition_count(
    df: DataFrame, max_rows: int, split_threshold: float = math.inf
) -> int:
    n_rows, n_components = df.agg(F.count("*"), F.zeroifnull(F.sum("width"))).first()
    return math.ceil(
        max(
            1,
            n_rows / max_rows,
            n_components / TILE_COMPONENTS,
            math.sqrt(n_rows / split_threshold),
        )
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_tile(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    projections: int,
    seed: int,
    segment_rows: int,
) -> pa.Table:
    batch = QueryBatch(block["id"].to_numpy(), to_matrix(block["vector"]), k)
    if block.num_rows:
        directions = random_projections(projections, batch.queries.shape[1], seed)
        # Row order after a shuffle is nondeterministic, so sort to give a retried task the same segments.
        shard = shard.sort_by("id")
        for rows in row_chunks(shard.num_rows, 1, segment_rows):
            CollisionIndex(
                shard["id"][rows].to_numpy(),
                to_matrix(shard["vector"][rows]),
                directions,
            ).search(batch)
    match_idx = np.nonzero(np.isfinite(batch.distances))
    matches = pa.table(
        {
            "query_id": batch.query_ids[match_idx[0]],
            "vec_id": batch.ids[match_idx],
            "score": batch.distances[match_idx],
        }
    )
    deduplicated = matches.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "min")])
    return deduplicated.rename_columns({"score_min": "score"})
