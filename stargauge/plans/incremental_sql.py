"""DuckDB reference queries for the incremental jobs. Each does a full recompute."""

from stargauge.plans.steps_sql import (
    HISTOGRAMS,
    LABEL,
    LATEST_EVENTS,
    TERM_COUNTS,
    TOKENS,
    WORDS,
)

_MERGED = f"""{LATEST_EVENTS},
merged AS (
    SELECT review_id, 'feed' AS origin, overall, review_text FROM latest
    UNION ALL SELECT review_id, 'reviews', overall, review_text FROM reviews ANTI JOIN latest USING (review_id))"""

MERGED_HISTOGRAMS_SQL = f"""
WITH {_MERGED}, documents AS (SELECT review_id AS id, *, {TOKENS} AS tokens FROM merged), {WORDS}, {HISTOGRAMS}
SELECT review_id, origin, {LABEL} AS label, n_known, histogram FROM histograms JOIN documents USING (id)
"""

UPDATED_FREQUENCIES_SQL = f"""
WITH {_MERGED},
documents AS (
    SELECT {{'is_new': false, 'review_id': review_id}} AS id, {TOKENS} AS tokens FROM reviews
    UNION ALL SELECT {{'is_new': true, 'review_id': review_id}}, {TOKENS} FROM merged),
{TERM_COUNTS}
SELECT bucket, count(*) FILTER (NOT id.is_new) AS old_doc_freq, count(*) FILTER (id.is_new) AS doc_freq,
       ln((SELECT count(*) + 1 FROM merged) / (count(*) FILTER (id.is_new) + 1)) AS idf
FROM term_counts GROUP BY bucket
"""
