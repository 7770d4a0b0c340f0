"""Word co-occurrence counts within a context window."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.lookup import join_words, map_known_words
from stargauge.operators.tokens import (
    get_passthrough_columns,
    explode_tokens,
    collect_by_position,
)
from stargauge.runtime.arrays import row_chunks
from stargauge.runtime.scratch import checkpoint_table
from stargauge.runtime.sizing import fits_broadcast
from stargauge.settings import CONTEXT_WINDOW

PAIRS_SCHEMA = "low bigint, high bigint, count bigint, nearness bigint"


def count_context_pairs(
    documents: DataFrame, vocabulary: DataFrame, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return (word, context_word, n_pairs): how often two vocabulary words co-occur within `window` positions.

    Out-of-vocabulary words are removed before the window is applied. Pairs are counted by word ID, which is
    several times faster than by string, and in one direction only, because the counts are symmetric.
    """
    word_ids = checkpoint_table(
        vocabulary.select("word", F.monotonically_increasing_id().alias("number"))
    )
    id_pairs = count_indexed_pairs(documents, word_ids, window)
    if fits_broadcast(word_ids):
        word_ids = F.broadcast(word_ids)
    word_pairs = id_pairs.join(word_ids.toDF("one", "low"), "low").join(
        word_ids.toDF("other", "high"), "high"
    )
    is_self_pair = F.col("low") == F.col("high")
    center_words = F.when(is_self_pair, F.array("one")).otherwise(
        F.array("one", "other")
    )
    return word_pairs.withColumn("word", F.explode(center_words)).select(
        "word",
        F.when(F.col("word") == F.col("one"), F.col("other"))
        .otherwise(F.col("one"))
        .alias("context_word"),
        (F.col("count") * F.when(is_self_pair, 2).otherwise(1)).alias("n_pairs"),
    )


def count_indexed_pairs(
    documents: DataFrame, numbers: DataFrame, window: int
) -> DataFrame:
    """Return (low, high, count, nearness) for words in `numbers(word, number)` that co-occur within `window` positions.

    Each co-occurrence adds `window` to `nearness`, minus the number of words between the two.
    """
    if fits_broadcast(numbers):
        table = numbers.toArrow()
        count_pairs = partial(_count_pairs_in_batch, window)
        texts = documents.select("tokens")
        partial_counts = map_known_words(
            texts, table["word"], table["number"].to_numpy(), count_pairs, PAIRS_SCHEMA
        )
        return partial_counts.groupBy("low", "high").agg(
            *(F.sum(name).alias(name) for name in ("count", "nearness"))
        )
    known_tokens = join_words(explode_tokens(documents), numbers)
    texts = known_tokens.groupBy(*get_passthrough_columns(documents)).agg(
        collect_by_position("number").alias("text")
    )
    return _count_unordered_pairs(texts, window)


def _count_pairs_in_batch(
    window: int,
    numbers: np.ndarray,
    batch: pa.RecordBatch,
    found: np.ndarray,
    n_known: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a batch's pairs, since most are duplicates, processing a bounded number of tokens at a time."""
    doc_indices = np.repeat(np.arange(batch.num_rows, dtype=np.int32), n_known)
    for chunk in row_chunks(len(found), 1):
        span = slice(chunk.start, chunk.stop + window)
        keys = _encode_pair_keys(
            found[span],
            doc_indices[span],
            chunk.stop - chunk.start,
            len(numbers),
            window,
        )
        keys.sort()
        for key_chunk in row_chunks(len(keys), window):
            pairs = keys[key_chunk] // window
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            counts = np.diff(starts, append=len(pairs))
            nearness = counts * window - np.add.reduceat(
                keys[key_chunk] - pairs * window, starts
            )
            word_ids = [
                numbers[indices] for indices in np.divmod(pairs[starts], len(numbers))
            ]
            yield pa.record_batch(
                {
                    "low": np.minimum(*word_ids),
                    "high": np.maximum(*word_ids),
                    "count": counts,
                    "nearness": nearness,
                }
            )


def _encode_pair_keys(
    words: np.ndarray, doc_indices: np.ndarray, n_left: int, n_words: int, window: int
) -> np.ndarray:
    """Encode (lower word, higher word, gap) as one integer for each pair starting in the first `n_left` tokens."""
    keys = np.empty(n_left * window, np.int64)
    n_keys = 0
    for gap in range(window):
        right_slice = slice(gap + 1, gap + 1 + n_left)
        right = words[right_slice]
        left = words[: len(right)]
        same_document = doc_indices[: len(right)] == doc_indices[right_slice]
        pairs = (np.minimum(left, right) * n_words + np.maximum(left, right))[
            same_document
        ]
        keys[n_keys : n_keys + len(pairs)] = pairs * window + gap
        n_keys += len(pairs)
    return keys[:n_keys]


def _count_unordered_pairs(texts: DataFrame, window: int) -> DataFrame:
    right_context = F.array(
        *(
            F.get("text", F.col("position") + distance)
            for distance in range(1, window + 1)
        )
    )
    return (
        texts.select("text", F.posexplode("text").alias("position", "earlier"))
        .select("earlier", F.posexplode(right_context).alias("gap", "later"))
        .filter(F.col("later").isNotNull())
        .groupBy(
            F.least("earlier", "later").alias("low"),
            F.greatest("earlier", "later").alias("high"),
        )
        .agg(
            F.count("*").alias("count"), F.sum(window - F.col("gap")).alias("nearness")
        )
    )
