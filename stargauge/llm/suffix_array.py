"""Deduplication of long passages with a sparse suffix array (after Grabowski and Raniszewski, 2015).

Only suffixes that start at a minimiser are kept. They are bucketed by their first words and sorted, so that
suffixes with a common prefix are adjacent. The longest common prefixes (LCP) of adjacent suffixes extend each
match to the right. The same procedure on the reversed preceding words extends it to the left.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.anchors import (
    SITES_PER_SALT,
    partition_by_anchor,
    extract_shared_excerpts,
)
from stargauge.llm.repeats import remove_repeated_spans, find_repeated_spans

MIN_WORDS = 50
SEED_WORDS = 8


def sparse_suffix_array(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    sites_per_share: int = SITES_PER_SALT,
) -> DataFrame:
    """Return the suffixes at repeated minimisers, from `anchors.extract_shared_excerpts`, sorted within partitions.

    Each suffix is truncated at the end of its own windows; a longer match continues at the next minimiser.
    Suffixes with different seeds cannot match, so the buckets need no global sort and no sampling pass.
    """
    suffixes = extract_shared_excerpts(documents, min_words, min(seed_words, min_words))
    return partition_by_anchor(suffixes, sites_per_share).sortWithinPartitions("suffix")


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    keep_first: bool = True,
    sites_per_share: int = SITES_PER_SALT,
) -> DataFrame:
    """Remove every previously seen passage of at least `min_words` words from `documents(doc_id, text)`.

    Words are split on ASCII whitespace and compared verbatim. Occurrences are ordered by id and then position, so
    repeats within a document count. If `keep_first` is false, the first occurrence is removed as well. There are
    no false negatives; `seed_words` and `sites_per_share` affect only performance.

    Returns one row per input row, with the schema of `repeats.remove_repeated_spans`. Null text has no words and
    stays null. Null ids sort first. Rows with the same id and text duplicate each other, and neither ranks first.
    """
    suffixes = sparse_suffix_array(documents, min_words, seed_words, sites_per_share)
    return remove_repeated_spans(
        documents,
        find_repeated_spans(suffixes, _compare_neighbours, min_words),
        keep_first,
    )


def drop_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Apply `remove_repeated_passages` to `documents`, preserving the input columns.

    `n_chars`, if present, is recomputed where the text changed. Documents that lose all their words are dropped.
    """
    deduplicated = remove_repeated_passages(documents, min_words)
    is_changed = F.col("n_removed") > 0
    row = F.col("source").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("source.n_chars"))
        )
    return (
        deduplicated.filter(~is_changed | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def longest_common_prefixes(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading words each row shares with the previous row."""
    prefix_matches = np.logical_and.accumulate(
        sorted_rows[1:] == sorted_rows[:-1], axis=1
    )
    return np.append(0, prefix_matches.sum(axis=1))


def _prefix_intervals(sorted_rows: np.ndarray) -> np.ndarray:
    """Return a label matrix whose row d identifies the intervals of adjacent rows with an LCP of at least d."""
    depths = np.arange(sorted_rows.shape[1] + 1)
    return np.cumsum(longest_common_prefixes(sorted_rows) < depths[:, None], axis=1)


def _compare_neighbours(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left_order = np.lexsort([np.arange(len(left)), *left.T[::-1]])
    return _prefix_intervals(left[left_order])[
        :, np.argsort(left_order)
    ], _prefix_intervals(right)
