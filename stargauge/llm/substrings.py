"""Exact substring deduplication by seed and extend.

Documents are joined on their winnowed anchors. All matches of an anchor are then extended together, one word
at a time in both directions: a set of matching places splits wherever their words differ. That finds what
extending every pair would find, in time that grows with the number of places and not with its square.
"""

import numpy as np
from pyspark.sql import DataFrame

from stargauge.llm.anchors import (
    SITES_PER_SALT,
    partition_by_anchor,
    extract_shared_excerpts,
)
from stargauge.llm.repeats import remove_repeated_spans, find_repeated_spans

MIN_WORDS = 35
SEED_WORDS = 8


def remove_repeated_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    keep_first: bool = False,
    sites_per_share: int = SITES_PER_SALT,
) -> DataFrame:
    """Remove every repeated substring of at least `min_words` words from `documents(doc_id, text)`.

    Words are split on ASCII whitespace and compared verbatim. Repeats within a document count, and all are
    detected on the original input. With `keep_first`, the first occurrence by id and position is retained.
    `seed_words` and `sites_per_share` affect only performance.

    Returns one row per input row, with the schema of `repeats.remove_repeated_spans`. Null text has no words and
    stays null. Null ids sort first. Rows with the same id and text duplicate each other, and neither ranks first.
    """
    excerpts = partition_by_anchor(
        extract_shared_excerpts(documents, min_words, min(seed_words, min_words)),
        sites_per_share,
    )
    spans = find_repeated_spans(
        excerpts.sortWithinPartitions("anchor"), _extend_both_ways, min_words
    )
    return remove_repeated_spans(documents, spans, keep_first)


def extend_matches(words: np.ndarray) -> np.ndarray:
    """Return a label matrix whose row d assigns the same label to rows of `words` that share their first d words."""
    labels = np.zeros((words.shape[1] + 1, len(words)), np.int64)
    for depth, next_words in enumerate(words.T):
        labels[depth + 1] = np.unique(
            (labels[depth] << 32) | next_words, return_inverse=True
        )[1]
    return labels


def _extend_both_ways(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return extend_matches(left), extend_matches(right)
