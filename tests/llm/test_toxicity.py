"""Tests for ordinal regression parameter recovery and held-out toxicity classification accuracy."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.llm import ordinal, queries, toxicity
from stargauge.llm.tables import read_table
from tests.llm.rows import documents, generate_text, table, collect_sorted_rows

# Made-up insults, in order of increasing severity.
INSULTS = ["", "grumpo", "grumpo snarlix", "grumpo snarlix vexulon"]


def grades(spark, rows):
    return table(spark, rows, "doc_id bigint, severity int").withColumn(
        "grade", F.col("severity")
    )


def generate_ordinal_problem(n_rows):
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    dense = rng.normal(size=(n_rows, 3)) * (rng.random((n_rows, 3)) < 0.6)
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=n_rows))
    return (
        ordinal.SparseRows(dense.shape, *np.nonzero(dense), dense[dense != 0]),
        ranks,
        weights,
        thresholds,
    )


def test_fit_recovers_true_parameters():
    features, ranks, weights, thresholds = generate_ordinal_problem(20_000)
    fitted_weights, fitted_thresholds = ordinal.fit_ordinal(
        features, ranks, penalty=0.01
    )
    assert fitted_weights == pytest.approx(weights, abs=0.07)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.07)


def test_gradient_matches_finite_differences():
    features, ranks, _, _ = generate_ordinal_problem(50)
    point = np.array([0.3, -0.2, 0.1, -0.5, 0.2, -0.4])

    def loss_and_gradient(parameters):
        return ordinal.penalised_loss(parameters, features, ranks, 0.7)

    numerical_gradient = [
        (loss_and_gradient(point + step)[0] - loss_and_gradient(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(point))
    ]
    assert loss_and_gradient(point)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_false_positive_rate_and_recall_on_held_out_documents(spark, larger_data):
    corpus_df, labels_df = (
        read_table(spark, larger_data, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_model(
        corpus_df,
        labels_df.filter("doc_id % 4 > 0").withColumn("grade", F.col("toxic")),
    )
    scores_df = toxicity.score_toxicity(corpus_df, model).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    positive_rates = dict(
        scores_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_binary_labels_yield_four_ordered_grades_on_sample_documents(
    spark, larger_data
):
    scores = (
        queries.toxicity_scores(spark, larger_data)
        .orderBy("expected_severity", "grade")
        .collect()
    )
    assert len(scores) == read_table(spark, larger_data, "documents").count()
    assert [grade for grade, _ in groupby(score.grade for score in scores)] == [
        0,
        1,
        2,
        3,
    ]


def test_grades_unseen_texts_and_scores_edge_case_rows_as_non_toxic(spark):
    rows = [
        (seed, f"{generate_text(seed, 40)} {INSULTS[seed % 4]}") for seed in range(600)
    ] + [(600, None), (None, "x")]
    labels = [(seed, seed % 4) for seed in range(601)] + [(3, 0), (5, None), (None, 1)]
    model = toxicity.fit_severity_model(
        documents(spark, rows), grades(spark, labels), max_examples=400
    )
    assert np.all(np.diff(model.thresholds) > 0)

    unseen_rows = [
        (grade, f"{generate_text(-grade - 1, 40)}, {insult.upper()}!")
        for grade, insult in enumerate(INSULTS)
    ]
    non_toxic_rows = [
        (None, None),
        (10, ""),
        (10, ""),
        (11, generate_text(-9, 300_000)),
    ]
    corpus_df = documents(spark, unseen_rows + non_toxic_rows)
    scores = toxicity.score_toxicity(corpus_df, model).collect()
    assert len(scores) == 8
    for score in scores:
        expected = score.doc_id if score.doc_id in range(4) else 0
        assert (score.grade, score.is_toxic) == (expected, expected > 0)
        assert score.expected_severity == pytest.approx(expected, abs=0.2)
    filtered_df = toxicity.drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (0,),
        (10,),
        (10,),
        (11,),
        (None,),
    ]


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_fewer_than_two_grades(spark, labels, grade):
    corpus_df = documents(spark, [(1, "some text")])
    model = toxicity.fit_severity_model(corpus_df, grades(spark, labels))
    assert collect_sorted_rows(
        toxicity.score_toxicity(corpus_df, model), "grade", "is_toxic"
    ) == [(grade, grade > 0)]
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0
