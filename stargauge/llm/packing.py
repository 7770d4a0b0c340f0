"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

A document is split only if it exceeds the sequence capacity. The packing plan is built from a histogram of chunk
lengths, which has at most one entry per length regardless of corpus size. The plan is a list of patterns, each a
multiset of lengths with the number of sequences that use it. Chunks are then assigned to sequences by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal
from stargauge.llm.tokenizing import DEDUP_BATCH_BYTES, encode, load_vocabulary
from stargauge.llm.words import slice_by_size, split_batches, to_binary
from stargauge.runtime.arrays import (
    ELEMENTS_PER_CHUNK,
    expand_ranges,
    counts_to_offsets,
    to_ragged_lists,
)
from stargauge.runtime.scratch import materialize_table

CAPACITY = 2048
END_ID = 1
ID_TYPE = np.dtype("<u4")

# Chunks are ranked in about this many equally sized groups, plus one per length.
RANKING_GROUPS = 1 << 14

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

Pattern = tuple[dict[int, int], int]


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize `documents(doc_id, text)`, append `end_id`, and split into chunks of at most `capacity` tokens.

    Each chunk has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids` (little-endian
    uint32). Null or empty text yields only `end_id`. Duplicate rows and rows with null ids are preserved.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_chunk_batches, vocabulary, capacity, end_id), CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign `chunks(doc_id, start, length, ...)` a `sequence_id` and an `offset`, both zero-based with no gaps.

    Existing columns with those names are replaced; all others pass through. Chunks of equal length are ordered
    deterministically from `doc_id` and `start`. Raises `ValueError` if a length is not between 1 and `capacity`.
    """
    chunks = materialize_table(chunks.drop("sequence_id", "offset"))
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have a length that is not between 1 and {capacity}."
        )

    grouped = chunks.select(
        "length", _ranking_group(counts).alias("group"), F.struct("*").alias("piece")
    )
    window_spec = Window.partitionBy("length", "group").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked = grouped.withColumn("rank", F.row_number().over(window_spec) - 1)
    sizes = grouped.groupBy("length", "group").count().toArrow()
    groups = chunks.sparkSession.createDataFrame(
        _placement_runs_by_group(sizes, plan_patterns(counts, capacity))
    )
    with_runs = ranked.join(F.broadcast(groups), ["length", "group"])

    chunk_index = F.col("first") + F.col("rank")
    run = F.element_at(
        F.filter("runs", lambda candidate: candidate["first"] <= chunk_index), -1
    )
    assigned = with_runs.select(
        "piece", "length", chunk_index.alias("number"), run.alias("run")
    )
    sequence_id = F.expr("run.sequence + (number - run.first) div run.copies")
    offset = F.expr("run.offset + (number - run.first) % run.copies * length")
    return assigned.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, per-chunk `doc_ids` and `offsets`, and concatenated `ids`.

    Sequences are padded to `capacity`, except those whose length is already a power of two.
    """
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, n_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build packing patterns from a length histogram, as (chunk count by length, number of sequences) pairs.

    Each sequence starts with the longest remaining chunk, which is the hardest to place, and is filled with minimum
    slack. The pattern stays optimal while enough of its chunks remain, so it is reused until they run out.
    """
    remaining = +Counter(dict(sorted(counts.items(), reverse=True)))
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = best_fit_subset(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        patterns.append((pattern, n_sequences))
        for length, copies in pattern.items():
            remaining[length] -= copies * n_sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def best_fit_subset(available: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the multiset of available lengths with the largest sum not exceeding `capacity`.

    Solves bounded subset sum with a bitset in which bit s is set if sum s is reachable. Lengths are tried in the
    given order and the search stops at an exact fit, so listing long ones first saves short ones for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        if length > capacity:
            continue
        history.append((length, reachable))
        remaining = min(count, capacity // length)
        copies = 1
        while copies := min(copies, remaining):
            reachable |= (reachable << copies * length) & capacity_mask
            remaining, copies = remaining - copies, 2 * copies

    total, subset = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            subset[length] = subset.get(length, 0) + 1
            total -= length
    return subset


def _chunk_batches(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, DEDUP_BATCH_BYTES):
        encoded = encode(vocabulary.value, batch["text"])
        n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
        for rows in slice_by_size(n_tokens, ELEMENTS_PER_CHUNK):
            ids = np.insert(
                encoded[rows].flatten().to_numpy(), np.cumsum(n_tokens[rows]), end_id
            ).astype(ID_TYPE)
            sizes = n_tokens[rows] + 1
            doc_indices, chunk_indices = expand_ranges(0, -(-sizes // capacity))
            lengths = np.minimum(
                sizes[doc_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "doc_tokens": sizes[doc_indices],
                    "ids": to_binary(
                        ids, counts_to_offsets(lengths) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )


def _ranking_group(counts: Mapping[int, int]) -> Column:
    """Salt each length into a number of groups proportional to its chunk count, to avoid hot keys."""
    total = max(1, sum(counts.values()))
    n_groups = [
        1 + counts.get(length, 0) * RANKING_GROUPS // total
        for length in range(max(counts, default=0) + 1)
    ]
    return F.pmod(
        F.xxhash64("doc_id", "start"),
        array_literal(n_groups, "bigint")[F.col("length").cast("int")],
    )


def _build_placement_runs(patterns: list[Pattern]) -> pa.RecordBatch:
    """Map runs of chunks, indexed in length order, to their sequences and offsets.

    A run starts at chunk index `first` and places `copies` adjacent chunks at `offset` in each consecutive
    sequence, beginning with `sequence`.
    """
    runs, sequence_id = [], 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, copies, copies * n_sequences))
            offset += length * copies
        sequence_id += n_sequences
    _, sequence_ids, offsets, copies, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = counts_to_offsets(sizes)[:-1]
    return pa.record_batch(
        {
            "first": run_starts,
            "sequence": sequence_ids,
            "offset": offsets,
            "copies": copies,
        }
    )


def _placement_runs_by_group(sizes: pa.Table, patterns: list[Pattern]) -> pa.Table:
    """Return each ranking group's `first` chunk index and the placement `runs` that cover its chunks."""
    sizes = sizes.sort_by([("length", "ascending"), ("group", "ascending")])
    bounds = counts_to_offsets(sizes["count"].to_numpy())
    runs = _build_placement_runs(patterns)
    first_runs = (
        np.searchsorted(runs["first"].to_numpy(), bounds[:-1], side="right") - 1
    )
    n_runs = np.searchsorted(runs["first"].to_numpy(), bounds[1:]) - first_runs
    group_runs = to_ragged_lists(
        n_runs, runs.to_struct_array().take(expand_ranges(first_runs, n_runs)[1])
    )
    return pa.table(
        {
            "length": sizes["length"],
            "group": sizes["group"],
            "first": bounds[:-1],
            "runs": group_runs,
        }
    )
