"""Tests for report jobs on a small synthetic dataset with hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from stargauge.plans import clusters, diagnostics, histograms, ratings, text, tfidf
from stargauge.streaming import predictions
from tests.comparing import assert_same_rows
from tests.tables import write_tables

# Hash indices of three words with 2^20 buckets. Modulo 4, "good", "bad" and "dog" map to 0, "cat" to 3 and "toy" to 1.
GOOD, BAD, DOG = 899864, 669668, 54556

WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)
MIDNIGHT = datetime(2015, 7, 2)

TABLES = {
    "reviews": [
        # Train: the shares of clusters 0, 1 and 2 are (2/3, 0, 1/3), (0, 1/2, 1/2), and undefined.
        (1, "a", 5.0, "Good, good dog!", "12 31, 2013"),
        (2, "A", 1.0, "bad dog", "0001"),
        (3, None, 3.0, None, "2013"),
        # Validation: the shares are (1, 0, 0), all in cluster 3, and undefined.
        (4, "a", 4.0, "the good", "01 1, 2014"),
        (5, None, 2.0, "cat", "2014"),
        (6, "new", 5.0, "toy", "2014"),
        # Excluded from both splits: invalid rating or year.
        (7, "a", float("nan"), "dog", "2013"),
        (8, "a", 1.0, "bad", "0000"),
    ],
    "stop_words": [("the",), ("DOG",)],
    "word_clusters": [
        ("good", 0),
        ("bad", 1),
        ("dog", 2),
        ("cat", 3),
        ("fine", 0),
        ("nil", 0),
        ("awful", 1),
    ],
    "word_vectors": [
        *dict(
            good=[3, 0], fine=[0, 3], nil=[0, 0], bad=[1, 1], awful=[3, 1], toy=[0, 1]
        ).items()
    ],
    "linear_weights": [
        *(
            ("tfidf", bucket, weight)
            for bucket, weight in [(GOOD, 3.0), (DOG, 3.0), (BAD, -1.0), (5, 9.0)]
        ),
        ("embedding", 0, 1.0),
        ("histogram", 0, 5.0),
    ],
    "review_corpus": [(1, "a rare b b b b b a"), (2, "a. A"), (3, "a"), (4, None)],
    "review_feed": [
        (1, 1, None, 4.0, "good", None, MIDNIGHT - TICK, MIDNIGHT - TICK + WEEK),
        (1, 1, None, 4.0, "good", None, MIDNIGHT - TICK, MIDNIGHT - TICK + WEEK),
        (2, 1, None, 1.0, "good", None, MIDNIGHT - TICK, MIDNIGHT + WEEK),
        (3, 1, None, 2.0, "good", None, MIDNIGHT, MIDNIGHT - WEEK),
        (4, 2, None, 4.0, "dog", None, MIDNIGHT, MIDNIGHT),
        (5, 3, None, 1.0, "good", None, None, MIDNIGHT),
        (6, 4, None, None, "good", None, MIDNIGHT, MIDNIGHT),
        (7, 5, None, 1.0, "toy", None, MIDNIGHT, MIDNIGHT),
    ],
}

EXAMPLES = [
    (
        histograms.cluster_rating_correlation,
        {},
        [(0, 1, 1 / 3, 1.0), (1, 1, 1 / 4, -1.0), (2, 2, 5 / 12, -1.0)],
    ),
    # Only one review predates 2000, so the variance is zero and the correlation is undefined.
    (
        histograms.cluster_rating_correlation,
        {"cutoff_year": 2000},
        [(1, 1, 0.5, None), (2, 1, 0.5, None)],
    ),
    (
        histograms.cluster_share_drift,
        {},
        [
            (0, 1 / 3, 1 / 2, 1 / 6),
            (1, 1 / 4, 0.0, -1 / 4),
            (2, 5 / 12, 0.0, -5 / 12),
            (3, 0.0, 1 / 2, 1 / 2),
        ],
    ),
    (
        histograms.cluster_share_drift,
        {"cutoff_year": 2015},
        [
            (0, 5 / 12, None, None),
            (1, 1 / 8, None, None),
            (2, 5 / 24, None, None),
            (3, 1 / 4, None, None),
        ],
    ),
    # In cluster 0, the zero vector is closest to the centroid (1, 1). The two words in cluster 1 are equidistant.
    (
        clusters.cluster_cohesion,
        {},
        [(0, 3, 5.0 + 5.0 + 2.0, "nil"), (1, 2, 2.0, "awful")],
    ),
    # The global training mean is 3. Of the validation products, only "a" has a per-product mean (5).
    (
        ratings.baseline_rmse,
        {},
        [("train_mean", 3, 3, sqrt(6 / 3)), ("product_mean", 3, 3, sqrt(6 / 3))],
    ),
    (
        ratings.baseline_rmse,
        {"cutoff_year": 2000},
        [
            (baseline, 1, 5, sqrt((16 + 4 + 9 + 1 + 16) / 5))
            for baseline in ("train_mean", "product_mean")
        ],
    ),
    (
        ratings.baseline_rmse,
        {"cutoff_year": 2015},
        [("train_mean", 6, 0, None), ("product_mean", 6, 0, None)],
    ),
    (
        ratings.word_rating_profile,
        {},
        [("good", 1, 5.0, 2.0), ("bad", 1, 1.0, -2.0), ("dog", 2, 3.0, 0.0)],
    ),
    (
        tfidf.hash_collision_report,
        {"bits": (1, 2, 20)},
        [(1, 5, 2, 5, 10, 3), (2, 5, 3, 3, 8, 3), (20, 5, 5, 0, 0, 1)],
    ),
    (
        diagnostics.linear_model_top_words,
        {"top": 2},
        [
            ("highest", 1, DOG, 3.0, "dog", 3),
            ("highest", 2, GOOD, 3.0, "good", 2),
            ("lowest", 1, BAD, -1.0, "bad", 2),
            ("lowest", 2, DOG, 3.0, "dog", 3),
        ],
    ),
    # "a" and "b" each occur exactly five times. After "rare" is filtered out of the first review,
    # the context window of each "a" covers all five "b" tokens but not the other "a".
    (
        text.word_context_pairs,
        {},
        [("a", "b", 10), ("b", "a", 10), ("b", "b", 20), ("a", "a", 2)],
    ),
    (
        text.vocabulary_coverage,
        {},
        [
            (0, 1, 1, 1, 1, 0, 0),
            (1, 1, 2, 1, 2, 0, 0),
            (2013, 3, 4, 2, 4, 2, 1),
            (2014, 3, 4, 2, 2, 1, 1),
        ],
    ),
    # For ratings (4, 2, 5), the predictions are TF-IDF (3, 0, 0), embedding (3, null, 0) and histogram (5, 0, null).
    (
        diagnostics.stored_linear_rmse,
        {},
        [
            ("tfidf", 3, 10.0, sqrt(10)),
            ("embedding", 2, 13.0, sqrt(13)),
            ("histogram", 2, 2.5, sqrt(2.5)),
        ],
    ),
    # Event 1 is exactly a week late, so it is kept and deduplicated. Event 2 is a microsecond later and is dropped.
    (
        predictions.stream_daily_rmse,
        {},
        [(date(2015, 7, 1), 1, 1.0), (date(2015, 7, 2), 2, sqrt((9 + 16) / 2))],
    ),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize(
    "job, settings, expected", EXAMPLES, ids=[job.__name__ for job, _, _ in EXAMPLES]
)
def test_job_matches_hand_computed_result(spark, data, job, settings, expected):
    assert_same_rows(job(spark, data, **settings).collect(), expected)


def test_product_mean_requires_exact_non_null_key_match(spark, tmp_path):
    train = [("a", 5.0), ("a", 5.0), ("A", 1.0), (None, 1.0)]
    rating_rows = [(*row, "2013") for row in train] + [
        ("a", 5.0, "2014"),
        (None, 3.0, "2014"),
        ("a ", 4.0, "2014"),
    ]
    reviews = [
        (i, product, rating, None, year)
        for i, (product, rating, year) in enumerate(rating_rows)
    ]
    result = ratings.baseline_rmse(
        spark, write_tables(tmp_path, {"reviews": reviews})
    ).collect()
    assert_same_rows(
        result, [("train_mean", 4, 3, sqrt(5 / 3)), ("product_mean", 4, 3, sqrt(1 / 3))]
    )
