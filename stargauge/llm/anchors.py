"""Content-defined anchors for matching duplicate passages, selected by winnowing (Schleimer et al., 2003).

Each window of `window_words` words selects its minimiser: the n-gram of `seed_words` words with the smallest hash.
Selection depends only on the window's content, so identical windows select the same seed at the same offset.
Adjacent windows usually share a minimiser, so only a few percent of positions need to be shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.words import BY_WHITE_SPACE, Words, sequence_hashes, split_batches
from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.runtime.arrays import expand_ranges, row_chunks
from stargauge.runtime.scratch import materialize_table

TEXT_KEY = ["doc", "version"]
NULL_ID = -(1 << 63)
POSITION_MASK = np.uint64((1 << 32) - 1)
EXCERPTS_PER_BATCH = 1 << 15

# Anchors with more occurrences than this are salted into buckets of about this size to limit skew.
SITES_PER_SALT = 256

SITE_SCHEMA = (
    "doc bigint, version bigint, position int, anchor bigint, before int, after int"
)
EXCERPT_SCHEMA = "doc bigint, version bigint, position int, anchor bigint, n_sites bigint, prefix binary, suffix binary"


def text_key_columns() -> list[Column]:
    """Return the composite key (`doc`, `version`), which distinguishes texts even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("version")]


def extract_shared_excerpts(
    documents: DataFrame, window_words: int, seed_words: int
) -> DataFrame:
    """Extract the context of each minimiser whose seed is selected more than once in `documents(doc_id, text)`.

    `anchor` is the seed's hash, `n_sites` its number of selected occurrences, and `position` its first word's index.
    `prefix` contains the words before that position and `suffix` those starting at it, within the windows that
    selected it. Seeds are counted first, so excerpts are shuffled only for candidate duplicates.
    """
    if not 1 <= seed_words <= window_words:
        raise ValueError(
            f"A seed must have 1 to {window_words} words, not {seed_words}."
        )
    texts = documents.select(*text_key_columns(), "text")
    sites = materialize_table(
        texts.mapInArrow(partial(_find_sites, window_words, seed_words), SITE_SCHEMA)
    )
    sites = add_salt(sites, *TEXT_KEY, "position")
    anchor_counts = sites.groupBy("anchor").agg(
        F.count("*").alias("n_sites"), collect_salts()
    )
    shared_sites = join_salted(
        sites, anchor_counts.filter(F.col("n_sites") > 1), ["anchor"]
    )
    site = F.struct("position", "anchor", "n_sites", "before", "after")
    sites_by_text = materialize_table(
        shared_sites.repartition(*TEXT_KEY)
        .groupBy(TEXT_KEY)
        .agg(F.collect_set(site).alias("sites"))
    )
    return texts.join(sites_by_text, TEXT_KEY).mapInArrow(
        _extract_excerpts, EXCERPT_SCHEMA
    )


def partition_by_anchor(excerpts: DataFrame, sites_per_share: int) -> DataFrame:
    """Repartition excerpts by anchor, salting skewed anchors and flagging them in a new `is_scattered` column."""
    n_salts = F.ceil(F.col("n_sites") / sites_per_share)
    salt = F.pmod(F.xxhash64(*TEXT_KEY, "position"), n_salts)
    return excerpts.withColumn("is_scattered", n_salts > 1).repartition("anchor", salt)


def find_minimisers(
    words: Words, window_words: int, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return each minimiser's position, seed hash, and the prefix and suffix lengths (in words) its windows cover.

    At least one text must be as long as a window. Ties within a window resolve to the leftmost seed.
    """
    seed_hashes = sequence_hashes(sliding_window_view(words.hashes(), seed_words))
    rolling_min = (seed_hashes & ~POSITION_MASK) | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    span = 1
    seeds_per_window = window_words - seed_words + 1
    while step := min(span, seeds_per_window - span):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    _, starts = expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
    )
    min_positions = (rolling_min[starts] & POSITION_MASK).astype(np.int64)
    first_idx = np.flatnonzero(np.diff(min_positions, prepend=-1))
    last_idx = np.append(first_idx[1:], len(min_positions)) - 1
    positions = min_positions[first_idx]
    return (
        positions,
        seed_hashes[positions],
        positions - starts[first_idx],
        starts[last_idx] + window_words - positions,
    )


def _find_sites(
    window_words: int, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], BY_WHITE_SPACE)
        if words.counts.max() < window_words:
            continue
        positions, anchors, prefix_lengths, suffix_lengths = find_minimisers(
            words, window_words, seed_words
        )
        rows = words.text_of(positions)
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in TEXT_KEY},
                "position": (positions - words.bounds[rows]).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "before": prefix_lengths.astype(np.int32),
                "after": suffix_lengths.astype(np.int32),
            }
        )


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"], BY_WHITE_SPACE)
        all_sites = pa.RecordBatch.from_struct_array(batch["sites"].flatten())
        all_rows = np.repeat(
            np.arange(batch.num_rows), batch["sites"].value_lengths().to_numpy()
        )
        for chunk in row_chunks(len(all_rows), 1, EXCERPTS_PER_BATCH):
            sites, rows = all_sites[chunk], all_rows[chunk]
            positions = words.bounds[rows] + sites["position"].to_numpy()
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in TEXT_KEY},
                    **{name: sites[name] for name in ("position", "anchor", "n_sites")},
                    "prefix": words.phrases(
                        positions - sites["before"].to_numpy(), positions
                    ),
                    "suffix": words.phrases(
                        positions, positions + sites["after"].to_numpy()
                    ),
                }
            )
