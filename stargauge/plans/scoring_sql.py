"""DuckDB reference queries for the scoring jobs."""

from stargauge.plans.steps_sql import (
    EMBEDDING_PREDICTIONS,
    HISTOGRAM_PREDICTIONS,
    LEAVES,
    RECORDS,
    REVIEWS,
    TFIDF_PREDICTIONS,
    TOKENS,
    WORDS,
)

TFIDF_SCORES_SQL = f"WITH {REVIEWS}, {TFIDF_PREDICTIONS} SELECT id AS review_id, prediction FROM tfidf_predictions"

EMBEDDING_SCORES_SQL = f"""
WITH {REVIEWS}, {WORDS}, {EMBEDDING_PREDICTIONS}
SELECT id AS review_id, n_known, prediction FROM embedding_predictions
"""

LINE_SCORES_SQL = f"""
WITH {RECORDS}, documents AS (SELECT line_id AS id, {TOKENS} AS tokens FROM records), {WORDS}, {HISTOGRAM_PREDICTIONS}
SELECT id AS line_id, n_known, prediction FROM histogram_predictions
"""

FOREST_SCORES_SQL = f"""
WITH RECURSIVE {REVIEWS}, {WORDS}, {LEAVES}
SELECT id AS review_id, avg(leaf_value) AS prediction FROM leaves GROUP BY id
"""
