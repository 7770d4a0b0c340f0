"""Convert extended matches into spans of repeated words, and remove those spans from documents.

Matching pairs are never enumerated. A matcher labels the excerpts in a batch at each distance from their
seed, so that excerpts share a label if and only if their words match that far. A window is repeated if another
excerpt shares its labels on both sides. An anchor's excerpts may span any number of batches and tasks: each batch
resolves its local matches and emits one 128-bit digest per distinct window for cross-batch comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.anchors import TEXT_KEY, text_key_columns
from stargauge.llm.words import (
    BY_WHITE_SPACE,
    SPACE,
    Words,
    text_bytes,
    make_text_udf,
    to_binary,
)
from stargauge.runtime.arrays import expand_ranges, counts_to_offsets
from stargauge.runtime.scratch import materialize_table

# Takes the words before each seed and those from the seed onward, as rows of word ids ordered outward from the seed.
# Returns two label matrices, left and right, whose row d compares the first d of those words.
Matcher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Match kinds: the span also occurs elsewhere, also occurs earlier, or needs a cross-batch comparison.
REPEATED, SEEN_BEFORE, UNSETTLED = range(3)

MATCH_SCHEMA = (
    "doc bigint, version bigint, start int, stop int, kind tinyint, digest binary"
)
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeated_spans(
    excerpts: DataFrame, matcher: Matcher, window_words: int
) -> DataFrame:
    """Return the maximal spans covered by repeated windows in each text, as word index ranges `[start, stop)`.

    `repeated` covers every occurrence, and `seen_before` all but the first, ordered by id and position.
    The excerpts of an anchor must be adjacent unless their `is_scattered` column is true.
    """
    matches = materialize_table(
        excerpts.mapInArrow(
            partial(_match_batches, matcher, window_words), MATCH_SCHEMA
        )
    )
    is_pending = F.col("kind") == UNSETTLED
    resolved = (
        matches.filter(~is_pending)
        .drop("digest")
        .unionByName(_resolve_cross_batch_windows(matches.filter(is_pending)))
    )
    spans = _merge_overlaps(resolved.repartition(*TEXT_KEY))

    def collect_spans(kind: int) -> Column:
        return F.array_sort(
            F.collect_list(F.when(F.col("kind") == kind, F.struct("start", "stop")))
        )

    agg_exprs = collect_spans(REPEATED).alias("repeated"), collect_spans(
        SEEN_BEFORE
    ).alias("seen_before")
    return materialize_table(spans.groupBy(TEXT_KEY).agg(*agg_exprs))


def remove_repeated_spans(
    documents: DataFrame, spans: DataFrame, keep_first: bool
) -> DataFrame:
    """Remove the spans returned by `find_repeated_spans` from their source documents, preserving every row.

    Returns `doc_id`, `n_words`, `n_repeated`, `n_removed`, `removed_spans`, the remaining `text`, and the original
    row as a `source` struct with its text set to null. Whitespace following a span is removed with it.
    """
    source = F.struct("*").withField("text", F.lit(None).cast("string"))
    joined = documents.select(*text_key_columns(), "text", source.alias("source")).join(
        spans, TEXT_KEY, "left"
    )
    repeated = F.coalesce("repeated", F.array().cast(SPANS_TYPE))
    removed = F.coalesce("seen_before", repeated) if keep_first else repeated
    remove_spans_udf = make_text_udf(
        _remove_spans, "struct<n_words: bigint, text: string>"
    )
    return joined.withColumn("cut", remove_spans_udf("text", removed)).select(
        "source.doc_id",
        "cut.n_words",
        _count_covered_words(repeated).alias("n_repeated"),
        _count_covered_words(removed).alias("n_removed"),
        removed.alias("removed_spans"),
        "cut.text",
        "source",
    )


def _match_batches(
    matcher: Matcher, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, n_left = _encode_phrases(batch["prefix"], backwards=True)
        right, n_right = _encode_phrases(batch["suffix"], backwards=False)
        left_labels, right_labels = matcher(left, right)

        # One entry per window: its excerpt's row index and the number of its words before the seed.
        rows, n_before = expand_ranges(
            window_words - n_right, n_left + n_right - window_words + 1
        )
        base = batch.num_rows + 1
        labels = (n_before * base + left_labels[n_before, rows]) * base + right_labels[
            window_words - n_before, rows
        ]
        _, group_ids, group_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        ranks = _corpus_order(batch)[rows]
        min_ranks = np.full(len(group_sizes), base)
        np.minimum.at(min_ranks, group_ids, ranks)
        is_first = ranks == min_ranks[group_ids]

        for kind, mask in (
            (REPEATED, group_sizes[group_ids] > 1),
            (SEEN_BEFORE, ~is_first),
        ):
            yield _covering_spans(batch, rows[mask], n_before[mask], window_words, kind)
        mask = is_first & _may_span_batches(batch)[rows]
        yield _window_digests(batch, rows[mask], n_before[mask], n_left, window_words)


def _encode_phrases(
    phrases: pa.Array, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode phrases into zero-padded rows of 1-based word ids, and return them with their lengths."""
    data, offsets = text_bytes(phrases)
    word_offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
    counts = np.diff(np.searchsorted(word_offsets, offsets))
    rows, columns = expand_ranges(0, counts)
    encoded = np.zeros((len(counts), counts.max()), np.int32)
    word_ids = to_binary(data, word_offsets).dictionary_encode().indices.to_numpy()
    encoded[rows, counts[rows] - 1 - columns if backwards else columns] = word_ids + 1
    return encoded, counts


def _corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.array([batch[name].to_numpy() for name in ("position", "version", "doc")])
    order = np.lexsort(keys)
    ranks = np.zeros(batch.num_rows, np.int64)
    ranks[order[1:]] = np.cumsum(
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _may_span_batches(batch: pa.RecordBatch) -> np.ndarray:
    anchors = batch["anchor"].to_numpy()
    return (
        batch["is_scattered"].to_numpy(zero_copy_only=False)
        | (anchors == anchors[0])
        | (anchors == anchors[-1])
    )


def _covering_spans(
    batch: pa.RecordBatch, rows: np.ndarray, n_before: np.ndarray, width: int, kind: int
) -> pa.RecordBatch:
    """Merge the given windows into one span per excerpt. They always overlap because each contains the seed."""
    rows, first_indices, counts = np.unique(rows, return_index=True, return_counts=True)
    null_digests = pa.nulls(len(rows), pa.binary())
    return _build_match_batch(
        batch,
        rows,
        n_before[first_indices + counts - 1],
        width - n_before[first_indices],
        kind,
        null_digests,
    )


def _window_digests(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    n_before: np.ndarray,
    n_left: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    distinct_rows, excerpt_indices = np.unique(rows, return_inverse=True)
    excerpts = batch.take(distinct_rows)
    words = Words(
        pc.binary_join_element_wise(excerpts["prefix"], excerpts["suffix"], b""),
        BY_WHITE_SPACE,
    )
    starts = words.bounds[excerpt_indices] + n_left[rows] - n_before
    digests = map(
        xxhash.xxh3_128_digest, words.phrases(starts, starts + width).to_pylist()
    )
    return _build_match_batch(
        batch,
        rows,
        n_before,
        width - n_before,
        UNSETTLED,
        pa.array(digests, pa.binary()),
    )


def _build_match_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    n_before: np.ndarray,
    n_after: np.ndarray,
    kind: int,
    digests: pa.Array,
) -> pa.RecordBatch:
    positions = batch["position"].to_numpy()[rows]
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in TEXT_KEY},
            "start": (positions - n_before).astype(np.int32),
            "stop": (positions + n_after).astype(np.int32),
            "kind": np.full(len(rows), kind, np.int8),
            "digest": digests,
        }
    )


def _resolve_cross_batch_windows(windows: DataFrame) -> DataFrame:
    """Find duplicate windows across batches by digest. The input has one row per window per batch containing it."""
    window_spec = Window.partitionBy("digest").orderBy(*TEXT_KEY, "start")
    has_duplicate = F.coalesce(
        F.lag("start").over(window_spec), F.lead("start").over(window_spec)
    ).isNotNull()
    kinds = F.array(
        F.when(has_duplicate, REPEATED),
        F.when(F.rank().over(window_spec) > 1, SEEN_BEFORE),
    )
    classified = windows.select(
        *TEXT_KEY, "start", "stop", kinds.cast("array<tinyint>").alias("kind")
    )
    return classified.withColumn("kind", F.explode("kind")).filter(
        F.col("kind").isNotNull()
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*TEXT_KEY, "kind").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    with_group_ids = flagged.withColumn(
        "stretch", F.count_if("opens").over(window_spec)
    )
    grouped = with_group_ids.groupBy(*TEXT_KEY, "kind", "stretch")
    return grouped.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def _count_covered_words(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words(texts, BY_WHITE_SPACE)
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    # `Words` appends a space to every text, so its byte offsets are shifted by the text's row index.
    word_starts = np.append(words.starts, len(data) + len(texts))
    starts, stops = (
        np.minimum(
            word_starts[words.bounds[rows] + word_indices.to_numpy()] - rows,
            offsets[rows + 1],
        )
        for word_indices in spans.flatten().flatten()
    )
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    retained = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_bytes = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
    remaining = (
        to_binary(retained, offsets - counts_to_offsets(removed_bytes))
        .cast(pa.binary())
        .view(pa.string())
    )
    columns = {
        "n_words": words.counts,
        "text": pc.if_else(texts.is_valid(), remaining, None),
    }
    return pa.record_batch(columns).to_struct_array()
