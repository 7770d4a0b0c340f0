"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from stargauge.functions.text import NOT_LETTERS_OR_SPACES
from stargauge.plans import (
    clusters,
    diagnostics,
    embeddings,
    histograms,
    ingest,
    ratings,
    text,
    tfidf,
)
from stargauge.plans.ingest import parse_typed_lines
from stargauge.sources import inputs
from stargauge.sources.json_lines import records

# Expected (tokenisation count, shuffle count) for each job that runs as a single query plan.
PLAN_BUDGETS = {
    ingest.infer_review_schema: (0, 2),
    ratings.temporal_split: (0, 0),
    ratings.split_rating_profile: (1, 2),
    ratings.word_rating_profile: (1, 2),
    text.remove_stop_words: (1, 0),
    text.corpus_vocabulary: (1, 1),
    text.word_context_pairs: (1, 1),
    text.vocabulary_coverage: (1, 4),
    text.approx_vocabulary_size: (1, 3),
    text.approx_frequent_words: (1, 3),
    tfidf.hashed_term_counts: (1, 0),
    tfidf.tfidf_l2_vectors: (1, 0),
    tfidf.tfidf_train_only_idf: (1, 0),
    tfidf.hash_collision_report: (1, 3),
    tfidf.product_top_terms: (1, 3),
    embeddings.review_mean_embeddings: (1, 0),
    embeddings.product_embeddings: (1, 1),
    embeddings.reviews_nearest_to_word: (1, 0),
    embeddings.nearest_words_all: (0, 3),
    clusters.cluster_members: (0, 2),
    histograms.review_cluster_histograms: (1, 0),
    diagnostics.error_by_year_and_rating: (1, 2),
    diagnostics.worst_predictions_per_product: (1, 2),
    diagnostics.approx_error_quantiles: (1, 2),
    diagnostics.stored_linear_rmse: (0, 5),
}


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a function that captures a DataFrame's physical plan.

    Input repartitioning is disabled to match the plan for large inputs, which already have enough partitions.
    """
    monkeypatch.setattr(inputs, "spread", lambda df, key: df)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", PLAN_BUDGETS, ids=lambda job: job.__name__)
def test_plan_has_expected_tokenisation_and_shuffle_counts(
    spark, sample_data, plan_of, job
):
    plan = plan_of(job(spark, sample_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert (
        plan.count(NOT_LETTERS_OR_SPACES),
        plan.count("- Exchange "),
    ) == PLAN_BUDGETS[job]


@pytest.mark.parametrize(
    "job", [tfidf.product_top_terms, diagnostics.worst_predictions_per_product]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_data, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, sample_data)))


@pytest.mark.parametrize("job", [ratings.temporal_split, ratings.baseline_rmse])
def test_unused_review_text_column_is_pruned(spark, sample_data, plan_of, job):
    assert "review_text" not in plan_of(job(spark, sample_data))


def test_json_lines_are_parsed_once(spark, sample_data, plan_of):
    lines_df = inputs.read_table(spark, sample_data, "review_lines")
    assert plan_of(records(parse_typed_lines(lines_df, 2014))).count("from_json") == 1
