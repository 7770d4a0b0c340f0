"""Tests for model training, persistence and scoring against single-machine reference implementations."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.plans import clusters, histograms, linear, scoring, selection, training
from stargauge.runtime.session import setting
from stargauge.sources.inputs import Inputs
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.tables import generate_edge_case_tables, read_rows, write_tables

FITS = [
    (
        training.fit_embedding_linear_weights,
        linear.embedding_linear_sweep,
        scoring.score_embedding_linear,
        15.0,
    ),
    (
        training.fit_histogram_linear_weights,
        linear.histogram_linear_sweep,
        scoring.score_review_json,
        100.0,
    ),
]


def get_split(review):
    year = brute_force.parse_year(review["review_time"])
    if not year or not brute_force.is_rated(review):
        return "neither"
    return "train" if year < 2014 else "validation"


def to_json_line(review):
    rating = review["overall"] if brute_force.is_rated(review) else None
    return json.dumps(
        {
            "overall": rating,
            "reviewText": review["review_text"],
            "reviewTime": review["review_time"],
        }
    )


def fit_reference_weights(reviews, features, step):
    train = [
        (x, row["overall"])
        for row, x in zip(reviews, features)
        if x is not None and get_split(row) == "train"
    ]
    return brute_force.compute_gradient_descent_path(
        *map(np.array, zip(*train)), step, 5000
    )[-1]


@pytest.mark.parametrize(
    "fit, sweep, score, step", FITS, ids=["embedding", "histogram"]
)
def test_saved_model_rmse_matches_sweep(
    spark, sample_data, tmp_path, fit, sweep, score, step
):
    expected_rmse = sweep(spark, sample_data, steps=(step,)).first().rmse
    weights = fit(spark, sample_data, tmp_path).collect()
    assert sorted(row.feature_index for row in weights) == list(range(len(weights)))
    assert weights[0].validation_rmse == pytest.approx(expected_rmse)

    held_out = {
        row["review_id"]: row
        for row in read_rows(sample_data, "reviews")
        if get_split(row) == "validation"
    }
    write_tables(
        tmp_path,
        {
            "review_lines": [
                (key, "new.json", to_json_line(row)) for key, row in held_out.items()
            ]
        },
    )
    table_paths = {
        "reviews": f"{sample_data}/reviews.parquet",
        "review_lines": f"{tmp_path}/review_lines.parquet",
    }
    predictions = score(spark, Inputs(f"{tmp_path}/model", table_paths)).collect()
    errors = [
        row.prediction - held_out[row[0]]["overall"]
        for row in predictions
        if row[0] in held_out
    ]
    assert np.sqrt(np.mean(np.square(errors))) == pytest.approx(expected_rmse)


def test_diverged_fit_is_logged_and_writes_no_weights(
    spark, awkward_data, tmp_path, caplog
):
    assert (
        training.fit_histogram_linear_weights(
            spark, awkward_data, tmp_path, step=1e6
        ).collect()
        == []
    )
    assert spark.read.parquet(f"{tmp_path}/model/linear_weights.parquet").count() == 0
    assert "diverged" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        training.recluster_and_refit,
        training.json_to_rating_predictions,
        selection.select_best_rating_model,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_reviews_return_no_rows(spark, reviewless_data, job):
    assert job(spark, reviewless_data).collect() == []


def test_histogram_job_reads_saved_cluster_assignments(spark, tmp_path):
    tables = {
        "reviews": [(1, None, None, "dog cat dog", None)],
        "word_vectors": [("dog", [0.0]), ("cat", [9.0])],
        "cluster_centres": [(1 << 40, [1.0]), (-3, [8.0]), (5, [99.0])],
    }
    data = write_tables(tmp_path, tables)
    clusters.assign_word_clusters(spark, data, tmp_path)
    counts = histograms.review_cluster_histograms(
        spark, Inputs(data, {"word_clusters": f"{tmp_path}/word_clusters"})
    )
    assert sorted(row[:3] for row in counts.collect()) == [(1, 0, 1), (1, 2, 2)]


def test_recluster_and_refit_matches_reference(spark, awkward_data):
    vectors = brute_force.word_vectors(awkward_data)
    reviews = read_rows(awkward_data, "reviews")
    points = np.array(list(vectors.values()))
    centres = np.array(
        [centre for _, centre in sorted(generate_edge_case_tables()["cluster_centres"])]
    )
    word_to_cluster = dict(
        zip(
            vectors,
            brute_force.nearest(
                points, brute_force.run_lloyd_kmeans(points, centres, 50)
            )[0],
        )
    )
    cluster_ids = [
        [
            word_to_cluster[w]
            for w in brute_force.tokens(row["review_text"])
            if w in vectors
        ]
        for row in reviews
    ]
    features = [
        np.bincount(ids, minlength=len(centres)) / len(ids) if ids else None
        for ids in cluster_ids
    ]
    weights = fit_reference_weights(reviews, features, 2.0)
    expected = []
    for row, ids, x in zip(reviews, cluster_ids, features):
        if ids and get_split(row) != "neither":
            histogram = " ".join(
                f"{cluster}:{ids.count(cluster)}" for cluster in sorted(set(ids))
            )
            expected.append(
                (
                    row["review_id"],
                    get_split(row),
                    row["overall"],
                    len(ids),
                    histogram,
                    weights @ x,
                )
            )
    assert_same_rows(
        training.recluster_and_refit(spark, awkward_data, step=2.0).collect(), expected
    )


def test_json_predictions_include_source_file_and_line_number(
    spark, awkward_data, tmp_path, caplog
):
    reviews = read_rows(awkward_data, "reviews")
    word_counts = brute_force.count_corpus_words(awkward_data)
    vectors = {
        word: vector
        for word, vector in brute_force.word_vectors(awkward_data).items()
        if word in word_counts
    }
    mean_vectors = [
        brute_force.mean_vector(brute_force.tokens(row["review_text"]), vectors)
        for row in reviews
    ]
    weights = fit_reference_weights(reviews, mean_vectors, 15.0)

    # Each file starts with a deliberately malformed record and a blank line.
    filenames = ["b.json", "a b%20.json", "007"]
    contents = {name: ["\ufeff{}", " \t"] for name in filenames}
    expected = [(name, 1, "malformed", None, None) for name in filenames]
    for i, (row, x) in enumerate(zip(reviews, mean_vectors)):
        name, label = filenames[i % 3], (
            row["overall"] if brute_force.is_rated(row) else None
        )
        contents[name].append(to_json_line(row))
        expected.append(
            (
                name,
                len(contents[name]),
                get_split(row),
                label,
                None if x is None else weights @ x,
            )
        )
    lines = [
        (3 * n + k - 50, name, line)
        for k, name in enumerate(filenames)
        for n, line in enumerate(contents[name])
    ]
    data = write_tables(
        tmp_path, generate_edge_case_tables() | {"review_lines": lines[::-1]}
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(
            training.json_to_rating_predictions(spark, data, tmp_path).collect(),
            expected,
        )
    assert sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect()) == [
        (n, 1, "\ufeff{}") for n in sorted(filenames)
    ]
    assert "3 lines are malformed" in caplog.text


@pytest.mark.parametrize(
    "fixture, only_raw_tfidf", [("awkward_data", False), ("sample_data", True)]
)
def test_best_model_predictions_reproduce_common_rmse(
    spark, request, tmp_path, monkeypatch, fixture, only_raw_tfidf
):
    data = request.getfixturevalue(fixture)
    if only_raw_tfidf:
        monkeypatch.setattr(
            selection,
            "side_by_side",
            lambda spark, first_task, *other_tasks: [first_task()],
        )
    rows = selection.select_best_rating_model(
        spark, data, tmp_path, forest_sizes=(3, 10)
    ).collect()
    candidates = spark.read.parquet(f"{tmp_path}/candidates")
    assert candidates.count() == (5 if only_raw_tfidf else 34)
    assert {row[3:] for row in rows} == {
        tuple(candidates.orderBy(F.asc_nulls_last("common_rmse")).first())
    }

    reviews = {row["review_id"]: row for row in read_rows(data, "reviews")}
    vector_vocab = (
        brute_force.word_vectors(data).keys()
        & brute_force.count_corpus_words(data).keys()
    )
    cluster_vocab = {row["word"] for row in read_rows(data, "word_clusters")}
    assert sorted(row.review_id for row in rows) == sorted(reviews)
    errors = []
    for row in rows:
        words = set(brute_force.tokens(reviews[row.review_id]["review_text"]))
        if (
            get_split(reviews[row.review_id]) == "validation"
            and words & vector_vocab
            and words & cluster_vocab
        ):
            errors.append(row.prediction - row.label)
    assert (len(errors), np.sqrt(np.mean(np.square(errors)))) == pytest.approx(
        (rows[0].n_common, rows[0].common_rmse)
    )
