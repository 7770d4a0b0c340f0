"""DuckDB reference queries for the rating and holdout jobs."""

from stargauge.plans.steps_sql import CONTENT_WORDS, REVIEWS

TEMPORAL_SPLIT_SQL = (
    f"WITH {REVIEWS} SELECT review_id, review_year, label, split FROM documents"
)

SPLIT_PROFILE_SQL = f"""
WITH {REVIEWS}
SELECT review_year, overall, split, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share_of_split, avg(len(tokens)) AS mean_tokens
FROM documents WHERE split <> 'neither' GROUP BY review_year, overall, split
"""

WORD_RATINGS_SQL = f"""
WITH {REVIEWS}, {CONTENT_WORDS}, train AS (SELECT id, label FROM documents WHERE split = 'train')
SELECT word, count(*) AS n_reviews, avg(label) AS mean_rating, avg(label) - (SELECT avg(label) FROM train) AS lift
FROM (SELECT DISTINCT id, word FROM content_words) JOIN train USING (id) GROUP BY word
"""

BASELINE_ERRORS_SQL = f"""
WITH {REVIEWS},
train AS (SELECT product_id, label FROM documents WHERE split = 'train'),
products AS (SELECT product_id, avg(label) AS own_mean FROM train GROUP BY product_id),
validation AS (
    SELECT label, own_mean, (SELECT avg(label) FROM train) AS train_mean
    FROM documents LEFT JOIN products USING (product_id) WHERE split = 'validation')
SELECT unnest(['train_mean', 'product_mean']) AS baseline, (SELECT count(*) FROM train) AS n_train,
       count(*) AS n_validation,
       sqrt(unnest([avg((label - train_mean) ** 2), avg((label - coalesce(own_mean, train_mean)) ** 2)])) AS rmse
FROM validation
"""
