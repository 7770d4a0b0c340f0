"""Verify that the approximate jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from stargauge.plans import diagnostics, ratings, scoring, text
from tests import brute_force
from tests.tables import generate_edge_case_tables, read_rows, write_tables


@pytest.fixture(
    params=["larger_data", "awkward_data", "reviewless_data", "wordless_data"]
)
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def wordless_data(tmp_path_factory):
    reviews = [(1, None, 5.0, None, "2012"), (2, None, 4.0, "123", "2015")]
    return write_tables(
        tmp_path_factory.mktemp("wordless"),
        generate_edge_case_tables() | {"reviews": reviews},
    )


def test_vocabulary_size_within_error_bounds(spark, data):
    tokens_by_year = defaultdict(list)
    for review in read_rows(data, "reviews"):
        if year := brute_force.parse_year(review["review_time"]):
            tokens_by_year[year] += brute_force.tokens(review["review_text"])
    rows = sorted(text.approx_vocabulary_size(spark, data).collect())
    seen_words = set()
    assert [row[:2] for row in rows] == sorted(
        (year, len(words)) for year, words in tokens_by_year.items()
    )
    for row in rows:
        seen_words |= set(tokens_by_year[row.review_year])
        assert row.distinct_words == pytest.approx(
            len(set(tokens_by_year[row.review_year])), rel=0.03
        )
        assert row.cumulative_words == pytest.approx(len(seen_words), rel=0.03)


@pytest.mark.parametrize("min_share", [0.001, 0.02])
def test_frequent_words_within_error_bounds(spark, data, min_share):
    counts = Counter(
        word
        for row in read_rows(data, "reviews")
        for word in brute_force.tokens(row["review_text"])
    )
    stop_words = {row["word"] for row in read_rows(data, "stop_words")}
    min_count = min_share * counts.total()
    rows = text.approx_frequent_words(spark, data, min_share=min_share).collect()
    assert len({row.word for row in rows}) == len(rows)
    assert {row.word for row in rows} >= {
        word for word, count in counts.items() if count >= min_count
    }
    for row in rows:
        assert (
            counts[row.word]
            >= min_count / 2
            >= abs(row.estimated_count - counts[row.word])
        )
        assert (row.total_tokens, row.is_stop_word) == (
            counts.total(),
            row.word in stop_words,
        )


def test_error_quantiles_within_rank_bounds(spark, data):
    errors = defaultdict(list)
    predictions_df = scoring.score_embedding_linear(spark, data)
    for row in predictions_df.join(
        ratings.temporal_split(spark, data), "review_id"
    ).collect():
        if row.split != "neither":
            errors[row.split].append(abs(row.prediction - row.label))
    rows = diagnostics.approx_error_quantiles(spark, data).collect()
    assert sorted(row[:2] for row in rows) == [
        (split, level) for split in sorted(errors) for level in (0.5, 0.9, 0.99)
    ]
    for row in rows:
        sorted_errors = sorted(errors[row.split])
        n = row.n_reviews
        min_rank = max(math.floor((row.quantile - 0.001) * n), 1)
        max_rank = min(math.ceil((row.quantile + 0.001) * n), n)
        assert n == len(sorted_errors)
        assert (
            sorted_errors[min_rank - 1] - 1e-9
            <= row.abs_error
            <= sorted_errors[max_rank - 1] + 1e-9
        )
