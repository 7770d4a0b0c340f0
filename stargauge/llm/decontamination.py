"""Detect benchmark contamination in a corpus with Wu-Manber multi-pattern search (Wu and Manber, 1994).

Matching operates on words rather than characters. Each cursor hashes the block of words ending at its position
and looks up how far it can safely skip in a shift table. On a zero shift, the block hash selects a bucket of
patterns, and those whose prefix hash also matches are verified byte by byte. The documents are never shuffled.
"""

import math
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    sequence_hashes,
    make_text_udf,
)
from stargauge.runtime.arrays import expand_ranges, counts_to_offsets, to_ragged_lists
from stargauge.runtime.scratch import broadcasted, materialize_table
from stargauge.runtime.sizing import ROW_OVERHEAD_BYTES, get_broadcast_limit

WINDOW_WORDS = 10
BLOCK_WORDS = 3

# The text is split across many cursors so that NumPy can vectorise the scan.
WORDS_PER_CURSOR = 64

# Estimated search table size per byte of benchmark text, excluding the window text itself.
TABLE_BYTES_PER_BYTE = 20

REPORT_TYPE = (
    "struct<n_words: bigint, hit_positions: array<int>, item_ids: array<string>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Search `documents(doc_id, text)` for every window of `benchmark(item_id, text)`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Returns one row per row of
    `documents`, including duplicates and null ids: `doc_id`, `n_words`, `hit_positions` (zero-based positions of
    the words in any match) and `item_ids` (distinct, sorted as strings). Null texts have no words. Items with a
    null id still match but are omitted from `item_ids`.

    If the estimated size of the search tables exceeds the broadcast limit, the search runs in multiple passes.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_stats = items.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + ROW_OVERHEAD_BYTES), F.count("*")
    ).first()
    table_bytes = (item_stats[0] or 0) * (window_words + TABLE_BYTES_PER_BYTE)
    n_passes = min(
        item_stats[1], math.ceil(table_bytes / max(1, get_broadcast_limit(spark)))
    )
    if n_passes <= 1:
        patterns = spark.sparkContext.broadcast(
            compile_patterns(items.toArrow(), window_words)
        )
        return _search_texts(documents.select("doc_id", "text"), patterns)

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    reports = []
    for pass_idx in range(n_passes):
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_idx
        )
        with broadcasted(
            spark, compile_patterns(pass_items.toArrow(), window_words)
        ) as patterns:
            report = _search_texts(texts, patterns).withColumn(
                "is_first_pass", F.lit(pass_idx == 0)
            )
            reports.append(
                materialize_table(
                    report.filter(
                        F.col("is_first_pass") | (F.size("hit_positions") > 0)
                    )
                )
            )
    return _merge_reports(reduce(DataFrame.union, reports))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `documents` whose text contains a benchmark window, preserving all columns."""
    join_key = F.struct(
        documents["doc_id"].alias("id"), F.xxhash64(documents["text"]).alias("version")
    )
    report = find_contamination(
        documents.select(join_key.alias("doc_id"), "text"), benchmark, window_words
    )
    contaminated = materialize_table(
        report.filter(F.size("hit_positions") > 0).select("doc_id").distinct()
    )
    return documents.join(contaminated, join_key == contaminated["doc_id"], "left_anti")


def compile_patterns(items: pa.Table, window_words: int) -> SimpleNamespace:
    """Build one search table per window length, since the shortest pattern in a table limits every shift."""
    words = Words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    item_ids = items["item_id"].drop_null().unique().sort()
    item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
    lengths = np.minimum(words.counts, window_words)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows, starts = expand_ranges(
            words.bounds[:-1], np.where(lengths == length, words.counts - length + 1, 0)
        )
        tables.append(_build_search_table(words, starts, length, item_indices[rows]))
    return SimpleNamespace(tables=tables, item_ids=item_ids)


def find_candidate_ends(words: Words, table: SimpleNamespace) -> np.ndarray:
    """Return the word positions where a pattern may end. Only blocks visited by a cursor are hashed."""
    cursors = np.arange(table.length - 1, len(words), WORDS_PER_CURSOR)
    limits = np.minimum(cursors + WORDS_PER_CURSOR, len(words))
    ends = [cursors[:0]]
    while len(cursors):
        block_hashes = _ngram_hashes(words, cursors - table.block + 1, table.block)
        shifts = table.shifts[block_hashes % len(table.shifts)]
        ends.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(ends)


def _build_search_table(
    words: Words, starts: np.ndarray, length: int, item_indices: np.ndarray
) -> SimpleNamespace:
    block_size = min(BLOCK_WORDS, (length + 1) // 2)
    windows = words.phrases(starts, starts + length).dictionary_encode()
    pattern_ids = windows.indices.to_numpy()
    starts = starts[np.unique(pattern_ids, return_index=True)[1]]

    max_shift = length - block_size + 1
    shifts = np.full(
        max(1 << 16, 16 * len(starts)), max_shift, np.min_scalar_type(max_shift)
    )
    for shift in reversed(range(max_shift)):
        shifts[
            _ngram_hashes(words, starts + length - block_size - shift, block_size)
            % len(shifts)
        ] = shift

    keys = _bucket_keys(words, starts, length, block_size)
    key_order = np.argsort(keys)
    pattern_item_pairs = np.unique(
        np.column_stack([pattern_ids, item_indices])[item_indices >= 0], axis=0
    )
    return SimpleNamespace(
        length=length,
        block=block_size,
        shifts=shifts,
        keys=keys[key_order],
        patterns_by_key=key_order,
        texts=windows.dictionary,
        item_offsets=counts_to_offsets(
            np.bincount(pattern_item_pairs[:, 0], minlength=len(starts))
        ),
        items=pattern_item_pairs[:, 1].copy(),
    )


def _ngram_hashes(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    positions = starts[:, None] + np.arange(length)
    return sequence_hashes(words.hashes(positions.ravel()).reshape(positions.shape))


def _bucket_keys(
    words: Words, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Pack each window's last-block hash (its bucket) into the high bits and its prefix hash into the low bits."""
    suffix_hashes = _ngram_hashes(words, starts + length - block_size, block_size)
    return (suffix_hashes << 32) | (
        _ngram_hashes(words, starts, length - block_size) >> 32
    )


def _find_occurrences(
    words: Words, table: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and pattern id of every match."""
    ends = find_candidate_ends(words, table)
    starts = ends - table.length + 1
    starts = starts[words.text_of(starts) == words.text_of(ends)]
    keys = _bucket_keys(words, starts, table.length, table.block)
    left = np.searchsorted(table.keys, keys)
    candidates, key_positions = expand_ranges(
        left, np.searchsorted(table.keys, keys, side="right") - left
    )
    starts = starts[candidates]
    pattern_ids = table.patterns_by_key[key_positions]
    is_equal = pc.equal(
        words.phrases(starts, starts + table.length), table.texts.take(pattern_ids)
    )
    match_mask = is_equal.to_numpy(zero_copy_only=False)
    return starts[match_mask], pattern_ids[match_mask]


def _build_report(texts: pa.Array, patterns: SimpleNamespace) -> pa.StructArray:
    words = Words(texts, LETTERS_AND_DIGITS)
    is_hit = np.zeros(len(words), bool)
    row_item_pairs = [np.empty((0, 2), np.int64)]
    for table in patterns.tables:
        starts, pattern_ids = _find_occurrences(words, table)
        is_hit[starts[:, None] + np.arange(table.length)] = True
        rows, pattern_ids = np.unique(
            np.column_stack([words.text_of(starts), pattern_ids]), axis=0
        ).T
        item_starts = table.item_offsets[pattern_ids]
        matches, item_positions = expand_ranges(
            item_starts, table.item_offsets[pattern_ids + 1] - item_starts
        )
        row_item_pairs.append(
            np.column_stack([rows[matches], table.items[item_positions]])
        )
    item_rows, item_indices = np.unique(np.concatenate(row_item_pairs), axis=0).T
    hits = np.flatnonzero(is_hit)
    hit_rows = words.text_of(hits)
    positions = (hits - words.bounds[hit_rows]).astype(np.int32)
    columns = {
        "n_words": pa.array(words.counts),
        "hit_positions": to_ragged_lists(
            np.bincount(hit_rows, minlength=len(texts)), positions
        ),
        "item_ids": to_ragged_lists(
            np.bincount(item_rows, minlength=len(texts)),
            patterns.item_ids.take(item_indices),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _search_texts(df: DataFrame, patterns: Broadcast) -> DataFrame:
    report_udf = make_text_udf(
        lambda texts: _build_report(texts, patterns.value), REPORT_TYPE
    )
    return df.withColumn("report", report_udf("text")).select(
        *df.drop("text").columns, "report.*"
    )


def _merge_reports(reports: DataFrame) -> DataFrame:
    aggs = [
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
            col_name
        )
        for col_name in ("hit_positions", "item_ids")
    ]
    merged = reports.groupBy("doc_id", "version", "n_words").agg(
        *aggs, F.count_if("is_first_pass").alias("n_rows")
    )
    with_duplicates = merged.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.select("doc_id", "n_words", "hit_positions", "item_ids")
