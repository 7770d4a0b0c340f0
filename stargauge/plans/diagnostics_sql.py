"""DuckDB SQL equivalents of the model diagnostics jobs."""

from stargauge.plans.steps_sql import (
    EMBEDDING_PREDICTIONS,
    FREQUENCIES,
    HISTOGRAM_PREDICTIONS,
    LEAVES,
    REVIEWS,
    TFIDF_PREDICTIONS,
    WORDS,
)

LINEAR_MODEL_ERRORS_SQL = f"""
WITH {REVIEWS}, {TFIDF_PREDICTIONS}, {EMBEDDING_PREDICTIONS}, {HISTOGRAM_PREDICTIONS},
predictions AS (
    SELECT 'tfidf' AS model_name, id, prediction FROM tfidf_predictions
    UNION ALL SELECT 'embedding', id, prediction FROM embedding_predictions
    UNION ALL SELECT 'histogram', id, prediction FROM histogram_predictions),
errors AS (
    SELECT model_name, prediction - label AS error FROM predictions JOIN documents USING (id)
    WHERE split = 'validation')
SELECT model_name, count(error) AS n_validation, avg(error ** 2) AS mse, sqrt(avg(error ** 2)) AS rmse
FROM (SELECT unnest(['tfidf', 'embedding', 'histogram']) AS model_name) LEFT JOIN errors USING (model_name)
GROUP BY model_name
"""

ERROR_BY_TREE_COUNT_SQL = f"""
WITH RECURSIVE {REVIEWS}, {WORDS}, {LEAVES},
errors AS (
    SELECT id, tree_id, avg(leaf_value) OVER (PARTITION BY id ORDER BY tree_id) - label AS error
    FROM leaves JOIN documents USING (id) WHERE split = 'validation')
SELECT (row_number() OVER (ORDER BY tree_id))::INTEGER AS num_trees, count(id) AS n_validation,
       sqrt(avg(error ** 2)) AS rmse
FROM (SELECT DISTINCT tree_id FROM forest_nodes) LEFT JOIN errors USING (tree_id) GROUP BY tree_id
"""

ERROR_BY_YEAR_AND_RATING_SQL = f"""
WITH {REVIEWS}, {WORDS}, {HISTOGRAM_PREDICTIONS}
SELECT review_year, overall, count(*) AS n_reviews, avg(prediction - overall) AS mean_error,
       sqrt(avg((prediction - overall) ** 2)) AS rmse
FROM histogram_predictions JOIN documents USING (id) WHERE split <> 'neither' GROUP BY review_year, overall
"""

WORST_PREDICTIONS_SQL = f"""
WITH {REVIEWS}, {WORDS}, {EMBEDDING_PREDICTIONS}
SELECT product_id, (row_number() OVER by_error)::INTEGER AS rank, review_id, overall, prediction
FROM embedding_predictions JOIN documents USING (id) WHERE label IS NOT NULL AND product_id IS NOT NULL
WINDOW by_error AS (PARTITION BY product_id ORDER BY round(abs(prediction - overall), 9) DESC, review_id)
QUALIFY rank <= 3
"""

TOP_WEIGHTED_WORDS_SQL = f"""
WITH {REVIEWS}, {FREQUENCIES},
candidates AS (
    SELECT bucket, weight, string_agg(word, ' ' ORDER BY word) AS words, doc_freq
    FROM buckets JOIN frequencies USING (bucket) JOIN linear_weights ON model_name = 'tfidf' AND feature_index = bucket
    GROUP BY bucket, weight, doc_freq)
SELECT 'highest' AS direction, (row_number() OVER (ORDER BY weight DESC, bucket))::INTEGER AS rank, *
FROM candidates QUALIFY rank <= 40
UNION ALL
SELECT 'lowest', (row_number() OVER (ORDER BY weight, bucket))::INTEGER AS rank, * FROM candidates QUALIFY rank <= 40
"""
