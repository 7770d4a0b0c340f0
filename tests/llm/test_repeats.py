"""Tests for both repeated-passage removal methods against brute-force n-gram counting."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from stargauge.llm import queries, suffix_array
from stargauge.llm.substrings import remove_repeated_substrings
from stargauge.llm.suffix_array import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.rows import (
    documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)

parametrize_removal_methods = pytest.mark.parametrize(
    "remove",
    [
        partial(remove, sites_per_share=4)
        for remove in (remove_repeated_substrings, remove_repeated_passages)
    ],
    ids=["seed and extend", "suffix array"],
)


def make_rows_with_repeats():
    """Build rows with a tiny vocabulary, overlapping excerpts of one passage, a shared phrase and periodic text."""
    rng = random.Random(3)
    passage = generate_text(99, 40).split()
    texts = [generate_text(seed, rng.randrange(80), vocabulary=2) for seed in range(25)]
    for seed in range(60):
        start = rng.randrange(30)
        excerpt = " ".join(passage[start : start + rng.randrange(6, 20)])
        texts.append(
            f"{generate_text(seed, rng.randrange(12))} {excerpt}\n{generate_text(-seed, rng.randrange(12))}"
        )
    texts += [
        "ha " * 50,
        "tick tock\t" * 6,
        "é\x01 ü " * 9,
        generate_text(7, 11) + " | " + generate_text(7, 11),
    ]
    return list(enumerate(texts, -10))


def test_repeated_substrings_match_brute_force_on_sample_documents(spark, larger_data):
    rows = read_parquet_rows(larger_data, "documents", "doc_id", "text")
    retained_words = brute_force.get_retained_words(rows, 35, keep_first=False)
    word_counts = {
        doc_id: len(brute_force.split_on_whitespace(text)) for doc_id, text in rows
    }
    expected = [
        (
            doc_id,
            n,
            n - len(retained_words[doc_id]),
            brute_force.sha256(" ".join(retained_words[doc_id])),
        )
        for doc_id, n in word_counts.items()
    ]
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, larger_data)
    ) == sort_rows(expected)


def test_repeated_passages_match_brute_force_on_sample_documents(spark, larger_data):
    texts = dict(read_parquet_rows(larger_data, "documents", "doc_id", "text"))
    result = queries.repeated_passages(spark, larger_data).collect()
    retained_words = brute_force.get_retained_words(texts.items(), 50, keep_first=True)
    assert {
        row.doc_id: brute_force.split_on_whitespace(row.text) for row in result
    } == retained_words
    assert all(row.text == texts[row.doc_id] for row in result if not row.n_removed)
    assert any(row.n_removed for row in result)


@parametrize_removal_methods
@pytest.mark.parametrize("seed_words", [2, 11])
def test_removes_overlapping_repeats_across_batches(
    spark, tiny_batches, remove, seed_words
):
    rows = make_rows_with_repeats()
    result = remove(
        documents(spark, rows), min_words=11, seed_words=seed_words, keep_first=True
    ).collect()
    expected_keep_first, expected_drop_all = (
        brute_force.get_retained_words(rows, 11, keep_first)
        for keep_first in (True, False)
    )
    assert {
        row.doc_id: brute_force.split_on_whitespace(row.text) for row in result
    } == expected_keep_first
    assert all(
        row.n_words - row.n_repeated == len(expected_drop_all[row.doc_id])
        for row in result
    )


@parametrize_removal_methods
def test_edge_case_rows(spark, remove):
    long_text = generate_text(5, 250_000, vocabulary=10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "keep\n a b c d\t e  this\n"),
        (None, "a b c d e"),
        (4, "other text"),
    ]
    rows += [
        (6, "v w x y z"),
        (6, "v w x y z"),
        (7, f"{long_text} a b c d e"),
        (8, "A b c d e"),
        (9, "x" * 2_000_000),
    ]
    expected = [
        (1, 0, None),
        (2, 0, ""),
        (3, 0, " \n"),
        (4, 5, "keep\n this\n"),
        (None, 5, ""),
        (4, 0, "other text"),
    ]
    expected += [
        (6, 5, ""),
        (6, 5, ""),
        (7, 5, f"{long_text} "),
        (8, 0, "A b c d e"),
        (9, 0, "x" * 2_000_000),
    ]
    result_df = remove(
        documents(spark, rows), min_words=5, seed_words=3, keep_first=False
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_removed", "text") == sort_rows(
        expected
    )


@parametrize_removal_methods
def test_empty_corpus(spark, remove):
    assert remove(documents(spark, [])).count() == 0


def test_suffixes_are_sparse_and_sorted(spark):
    text = generate_text(1, 3000)
    duplicates_df = documents(spark, [(1, text), (2, text)])
    suffixes = [
        row.suffix for row in suffix_array.sparse_suffix_array(duplicates_df).collect()
    ]
    assert suffixes == sorted(suffixes)
    assert 100 < len(suffixes) < 400


def test_drop_repeated_passages_preserves_schema(spark):
    passage = generate_text(1, 50)
    rows = [(1, passage), (2, f"{passage} and more"), (3, passage), (4, None)]
    corpus_df = documents(spark, rows).withColumns(
        {"n_chars": F.lit(999), "source": F.lit("web")}
    )
    deduplicated_df = suffix_array.drop_repeated_passages(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (1, passage, 999),
        (2, "and more", 8),
        (4, None, 999),
    ]
