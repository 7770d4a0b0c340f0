"""DuckDB SQL equivalents of the histogram jobs."""

from stargauge.plans.steps_sql import HISTOGRAMS, REVIEWS, CLUSTER_SHARES, WORDS

REVIEW_HISTOGRAMS_SQL = f"""
WITH {REVIEWS}, {WORDS}, {CLUSTER_SHARES}
SELECT id AS review_id, cluster_index, token_count, share FROM shares
"""

HISTOGRAM_SETS_SQL = f"""
WITH {REVIEWS}, {WORDS}, {HISTOGRAMS}
SELECT review_id, split, label, n_known, histogram FROM histograms JOIN documents USING (id) WHERE split <> 'neither'
"""

RATING_CORRELATION_SQL = f"""
WITH {REVIEWS}, {WORDS}, {CLUSTER_SHARES},
train AS (SELECT id, label, cluster_index, share FROM shares JOIN documents USING (id) WHERE split = 'train'),
cells AS (
    SELECT id, label, unnest((SELECT list(DISTINCT cluster_index) FROM train)) AS cluster_index
    FROM (SELECT DISTINCT id, label FROM train)),
filled AS (
    SELECT cluster_index, cells.label, coalesce(share, 0) AS share FROM cells LEFT JOIN train USING (id, cluster_index))
SELECT cluster_index, count(*) FILTER (share > 0) AS n_reviews, avg(share) AS mean_share,
       CASE WHEN min(share) < max(share) AND min(label) < max(label) THEN corr(share, label) END AS correlation
FROM filled GROUP BY cluster_index
"""

SHARE_DRIFT_SQL = f"""
WITH {REVIEWS}, {WORDS}, {CLUSTER_SHARES},
used AS (SELECT id, split, cluster_index, share FROM shares JOIN documents USING (id) WHERE split <> 'neither'),
means AS (
    SELECT cluster_index,
           coalesce(sum(share) FILTER (split = 'train'), 0)
               / (SELECT nullif(count(DISTINCT id), 0) FROM used WHERE split = 'train') AS train_share,
           coalesce(sum(share) FILTER (split = 'validation'), 0)
               / (SELECT nullif(count(DISTINCT id), 0) FROM used WHERE split = 'validation') AS validation_share
    FROM used GROUP BY cluster_index)
SELECT *, validation_share - train_share AS share_change FROM means
"""
