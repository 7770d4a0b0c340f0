"""Near-duplicate detection by SimHash and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed under a family of bit masks, built so that any two fingerprints within the Hamming radius
collide under at least one mask. There are no false negatives, and only distinct fingerprints are compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from stargauge.llm.words import slice_by_size, make_text_udf
from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.runtime.arrays import expand_ranges, row_chunks
from stargauge.runtime.scratch import materialize_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64

# Buckets with more distinct fingerprints than this are split using a second covering family.
HOT_BUCKET_THRESHOLD = 128
COMPARISON_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `documents(doc_id, text)`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the minimum id
    in the connected component. Null and blank texts have fingerprint 0 and are linked like any other. Duplicate
    rows are preserved. Rows with null ids still link others; a component with only null ids has a null id.
    """
    hashed = materialize_table(
        documents.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    hashed = add_salt(hashed, "doc_id")
    distinct = materialize_table(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), collect_salts()
        )
    )
    roots = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )

    members = distinct.withColumnRenamed("salts", "document_salts").join(
        roots, "fingerprint", "left"
    )
    members = add_salt(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint"
    )
    components = members.groupBy("root").agg(
        F.min("least_id").alias("component_id"), collect_salts()
    )
    labelled = join_salted(members, components, ["root"]).withColumnRenamed(
        "document_salts", "salts"
    )
    return join_salted(hashed, labelled, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with null ids are dropped. If several rows share an id, only the first when ordered by text is kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = materialize_table(
        groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    )
    canonical_docs = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").asc_nulls_last())
    )
    return (
        canonical_docs.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is one shingle.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        bits = np.array(
            [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        )
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return make_text_udf(compute_simhashes, "bigint")(text)


def covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build masks containing `fixed_mask` such that any `max_distance` other bits are all excluded by some mask.

    Each free bit gets a non-zero code of `max_distance + 1` bits, and mask v includes the bits whose code has an
    odd inner product with v. With fewer codes than dimensions, some non-zero v is always orthogonal to them all.
    """
    codes = range(1, 2 << max_distance)
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    coded = [(bit, codes[i % len(codes)]) for i, bit in enumerate(free_bits)]
    return [
        fixed_mask
        | sum(1 << bit for bit, code in coded if (code & vector).bit_count() % 2)
        for vector in codes
    ]


def link_fingerprints(
    distinct: DataFrame, max_distance: int, crowded_bucket: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Build edges between distinct fingerprints that yield the same components as all pairs within `max_distance`.

    Members of a hot bucket differ only outside its mask, so a second covering family is applied to those bits. At a
    distance of 2 this leaves 12 free bits, which caps a bucket at 4,096 members regardless of data skew.
    """
    masks = covering_masks(max_distance)
    refined_masks = F.array(
        *(_mask_array(covering_masks(max_distance, mask)) for mask in masks)
    )
    bucket_key = F.col("fingerprint").bitwiseAND(F.col("mask"))

    entries = distinct.select(
        "fingerprint", F.posexplode(_mask_array(masks)).alias("table", "mask")
    )
    entries = add_salt(entries.withColumn("key", bucket_key), "fingerprint")
    sizes = entries.groupBy("table", "key").agg(
        F.count("*").alias("size"), collect_salts()
    )
    candidates = join_salted(entries, sizes.filter(F.col("size") > 1), ["table", "key"])

    final_masks = F.when(
        F.col("size") > crowded_bucket, refined_masks[F.col("table")]
    ).otherwise(F.array("mask"))
    exploded = candidates.select("fingerprint", F.explode(final_masks).alias("mask"))
    buckets = exploded.groupBy("mask", bucket_key).agg(
        F.collect_list("fingerprint").alias("members")
    )
    buckets = buckets.filter(F.size("members") > 1).select("members")
    return buckets.mapInArrow(partial(_link_bucket_members, max_distance), EDGE_SCHEMA)


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for rows in row_chunks(len(hashes), BITS):
        bit_counts += (
            np.unpackbits(hashes[rows].view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > len(hashes)


def _mask_array(masks: list[int]) -> Column:
    return F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in np.array(masks, np.uint64).view(np.int64).tolist()
        )
    )


def _link_bucket_members(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in slice_by_size(sizes, COMPARISON_BATCH_SIZE):
            members = batch["members"][rows].flatten().to_numpy()
            left, right = _find_close_pairs(
                members.view(np.uint64), sizes[rows], max_distance
            )
            yield build_star_edges(members[left], members[right])


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    buckets, positions = expand_ranges(1, sizes)
    n_following = sizes[buckets] - positions
    active, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        active = active[n_following[active] >= offset]
        matches = active[
            np.bitwise_count(members[active] ^ members[active + offset]) <= max_distance
        ]
        pairs.append([matches, matches + offset])
    return np.concatenate(pairs, axis=1)
