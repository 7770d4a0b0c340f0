"""Test linear model training jobs against dense single-machine reference implementations."""

import numpy as np
import pytest

from stargauge import settings
from stargauge.models import wide
from stargauge.plans import linear, scoring, tfidf
from stargauge.sources.inputs import Inputs
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.interruptions import Stopped, patch_with_failure
from tests.tables import generate_edge_case_tables, write_tables

SWEEPS = [
    linear.tfidf_linear_sweep,
    linear.tfidf_l2_linear_sweep,
    linear.embedding_linear_sweep,
    linear.histogram_linear_sweep,
    linear.tfidf_ridge_optimum,
]


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def expected_sweep(examples, step_sizes, max_iterations=5000):
    return [
        (step, *brute_force.compute_holdout_error(examples, step, max_iterations))
        for step in step_sizes
    ]


def test_raw_tfidf_sweep(spark, data):
    expected = expected_sweep(
        brute_force.build_tfidf_examples(data, unit=False),
        settings.RAW_TFIDF_STEPS,
        1000,
    )
    assert_same_rows(linear.tfidf_linear_sweep(spark, data).collect(), expected)


def test_sample_data_covers_diverging_and_converging_step_sizes(sample_data):
    expected = expected_sweep(
        brute_force.build_tfidf_examples(sample_data, unit=False),
        settings.RAW_TFIDF_STEPS,
        1000,
    )
    assert {row[-1] is None for row in expected} == {True, False}


def test_l2_normalised_tfidf_sweep(spark, data):
    expected = expected_sweep(
        brute_force.build_tfidf_examples(data, unit=True), settings.UNIT_TFIDF_STEPS
    )
    assert_same_rows(linear.tfidf_l2_linear_sweep(spark, data).collect(), expected)


def test_sweep_requires_only_stored_feature_splits(spark, awkward_data, tmp_path):
    tfidf.tfidf_feature_splits(spark, awkward_data, tmp_path)
    result = linear.tfidf_l2_linear_sweep(
        spark, Inputs(tables={"tfidf_sets": f"{tmp_path}/tfidf_sets"}), steps=(1.0,)
    )
    assert_same_rows(
        result.collect(),
        expected_sweep(
            brute_force.build_tfidf_examples(awkward_data, unit=True), [1.0]
        ),
    )


def test_embedding_sweep_uses_only_corpus_vocabulary(spark, data):
    word_counts = brute_force.count_corpus_words(data)
    vectors = {
        word: vector
        for word, vector in brute_force.word_vectors(data).items()
        if word in word_counts
    }
    expected = expected_sweep(
        brute_force.build_embedding_examples(data, vectors), settings.EMBEDDING_STEPS
    )
    assert_same_rows(linear.embedding_linear_sweep(spark, data).collect(), expected)


def test_histogram_sweep(spark, data):
    expected = expected_sweep(
        brute_force.histogram_examples(data), settings.HISTOGRAM_STEPS
    )
    assert_same_rows(linear.histogram_linear_sweep(spark, data).collect(), expected)


def test_backtest(spark, sample_data):
    examples = brute_force.histogram_examples(sample_data)
    years = (1, 2010, 2011, 2012, 2013, 2014)
    expected = [
        (year, *brute_force.compute_holdout_error(examples, 100.0, cutoff_year=year))
        for year in years
    ]
    assert_same_rows(
        linear.rolling_year_backtest(spark, sample_data, cutoff_years=years).collect(),
        expected,
    )


def test_learning_curve(spark, data):
    train, validation = brute_force.histogram_examples(data).split()
    history = brute_force.compute_gradient_descent_path(train.x, train.y, 100.0, 5000)
    expected = [
        (i, train.rmse(w), validation.rmse(w), np.linalg.norm(w))
        for i, w in enumerate(history, 1)
    ]
    assert_same_rows(linear.histogram_learning_curve(spark, data).collect(), expected)


def test_fitted_tfidf_weights(spark, data):
    train, _ = brute_force.build_tfidf_examples(data, unit=True).split()
    history = brute_force.compute_gradient_descent_path(train.x, train.y, 2.0, 5000)
    expected = [
        (*entry, len(history))
        for entry, used in zip(zip(train.columns, history[-1]), train.x.any(axis=0))
        if used
    ]
    assert_same_rows(linear.fit_tfidf_linear_weights(spark, data).collect(), expected)


def test_training_resumes_from_checkpoint_after_failure(spark, sample_data, tmp_path):
    with patch_with_failure(wide, "sum_arrays") as full_run_spy:
        uninterrupted = linear.fit_tfidf_linear_weights(spark, sample_data).collect()
    with patch_with_failure(wide, "sum_arrays", at_call=5), pytest.raises(Stopped):
        linear.fit_tfidf_linear_weights(spark, sample_data, tmp_path)
    with patch_with_failure(wide, "sum_arrays") as resumed_run_spy:
        resumed = linear.fit_tfidf_linear_weights(
            spark, sample_data, tmp_path
        ).collect()
    assert resumed_run_spy.call_count == full_run_spy.call_count - 4
    assert_same_rows(resumed, uninterrupted, tolerance=1e-12)


def test_saved_model_scores_are_independent_of_other_reviews(
    spark, awkward_data, tmp_path
):
    linear.fit_tfidf_linear_weights(spark, awkward_data, tmp_path)
    model_paths = {
        name: f"{tmp_path}/{name}"
        for name in ("linear_weights", "document_frequencies")
    }
    subset_dir = write_tables(
        tmp_path / "few",
        generate_edge_case_tables()
        | {"reviews": generate_edge_case_tables()["reviews"][:3]},
    )
    subset_scores = scoring.score_tfidf_linear(
        spark, Inputs(subset_dir, model_paths)
    ).collect()
    all_scores = dict(
        scoring.score_tfidf_linear(spark, Inputs(awkward_data, model_paths)).collect()
    )
    assert_same_rows(
        subset_scores,
        [(row.review_id, all_scores[row.review_id]) for row in subset_scores],
    )


@pytest.mark.parametrize(
    "cutoff_year",
    [2014, 2009],
    ids=["more_rows_than_features", "fewer_rows_than_features"],
)
def test_least_squares_returns_minimum_norm_solution(spark, sample_data, cutoff_year):
    examples = brute_force.build_embedding_examples(
        sample_data, brute_force.word_vectors(sample_data)
    )
    train, validation = examples.split(cutoff_year)
    weights = np.linalg.pinv(train.x, rcond=1e-12) @ train.y
    expected = [
        (dim, weight, train.rmse(weights), validation.rmse(weights))
        for dim, weight in enumerate(weights)
    ]
    assert_same_rows(
        linear.embedding_least_squares(
            spark, sample_data, cutoff_year=cutoff_year
        ).collect(),
        expected,
    )


def test_ridge_optimum(spark, data):
    train, validation = brute_force.build_tfidf_examples(data, unit=True).split()
    n, expected = len(train.y), []
    for penalty in (0.001, 0.0001):
        weights = train.x.T @ np.linalg.solve(
            train.x @ train.x.T + n * penalty * np.eye(n), train.y
        )
        objective = train.rmse(weights) ** 2 + penalty * weights @ weights
        expected.append(
            (penalty, n, len(validation.y), objective, validation.rmse(weights))
        )
    assert_same_rows(
        linear.tfidf_ridge_optimum(spark, data).collect(), expected, tolerance=1e-8
    )


@pytest.mark.parametrize("sweep", SWEEPS, ids=lambda sweep: sweep.__name__)
@pytest.mark.parametrize(
    "cutoff_year, empty", [(1, "n_train"), (10_000, "n_validation")]
)
def test_empty_split_returns_rows_with_null_rmse(
    spark, awkward_data, sweep, cutoff_year, empty
):
    rows = sweep(spark, awkward_data, cutoff_year=cutoff_year).collect()
    assert rows
    assert all(
        row[empty] == 0 and row.n_train + row.n_validation > 0 and row.rmse is None
        for row in rows
    )


@pytest.mark.parametrize(
    "job", [linear.histogram_learning_curve, linear.embedding_least_squares]
)
def test_empty_validation_split_reports_only_train_rmse(spark, awkward_data, job):
    rows = job(spark, awkward_data, cutoff_year=10_000).collect()
    assert rows
    assert all(row.validation_rmse is None and row.train_rmse > 0 for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        linear.histogram_learning_curve,
        linear.embedding_least_squares,
        linear.fit_tfidf_linear_weights,
    ],
)
def test_empty_training_split_returns_no_rows(spark, reviewless_data, job):
    assert job(spark, reviewless_data).collect() == []
