"""Tests for counting and sorting the word-context pairs used to train word vectors."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from stargauge.models import word2vec
from stargauge.operators import contexts
from stargauge.runtime.arrays import row_chunks


def test_pairs_are_counted_without_explode(spark, capsys):
    documents = spark.createDataFrame(
        [(1, ["a", "x", "b", "a"]), (2, ["b"]), (3, [])], "id int, tokens array<string>"
    )
    vocabulary = spark.createDataFrame(
        [("a", 7), ("b", -2)], "word string, number bigint"
    )
    pairs = contexts.count_indexed_pairs(documents, vocabulary, 5)
    pairs.explain()
    assert "Generate" not in capsys.readouterr().out
    assert sorted(pairs.collect()) == [(-2, 7, 2, 10), (7, 7, 1, 4)]


@pytest.mark.parametrize("window", [1, 5])
@pytest.mark.parametrize("lengths", [[0], [1, 1], [3, 0, 40, 1, 2, 9]])
def test_pairs_are_counted_across_chunk_boundaries(monkeypatch, window, lengths):
    monkeypatch.setattr(contexts, "row_chunks", partial(row_chunks, chunk_cells=11))
    word_ids = np.array([9, -4, 2, 5])
    indices = np.random.default_rng(0).integers(0, 4, sum(lengths))
    expected, actual = Counter(), Counter()
    for token_ids in np.split(word_ids[indices], np.cumsum(lengths)):
        for gap in range(window):
            for pair in zip(token_ids, token_ids[gap + 1 :]):
                expected.update(
                    {
                        (*sorted(pair), "count"): 1,
                        (*sorted(pair), "nearness"): window - gap,
                    }
                )
    for batch in contexts._count_pairs_in_batch(
        window, word_ids, pa.record_batch({"id": lengths}), indices, np.array(lengths)
    ):
        for row in batch.to_pylist():
            actual.update(
                {
                    (row["low"], row["high"], name): row[name]
                    for name in ("count", "nearness")
                }
            )
    assert actual == expected


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_contexts_are_sorted_per_word_across_batches(batch_rows):
    word_ids = np.repeat([-3, 0, 4, 8], [7, 20, 1, 12])
    context_ids = np.random.default_rng(0).permutation(40)
    batches = pa.table(
        {"word_number": word_ids, "context_number": context_ids}
    ).to_batches(batch_rows)
    sorted_pairs = pa.Table.from_batches(
        word2vec._sort_contexts_within_words(iter(batches))
    )
    assert list(zip(*sorted_pairs.to_pydict().values())) == sorted(
        zip(word_ids, context_ids)
    )
