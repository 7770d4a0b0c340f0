"""DuckDB reference SQL for the streaming predictions and metrics once the whole feed has been processed."""

from stargauge.plans.steps_sql import EVENTS, HISTOGRAM_PREDICTIONS, LEAVES, WORDS

EVENT_SCORES_SQL = f"""
WITH RECURSIVE {EVENTS}, {WORDS}, {LEAVES}
SELECT event_id, review_id, avg(leaf_value) AS prediction FROM leaves JOIN documents USING (id) GROUP BY ALL
"""

DAILY_ERRORS_SQL = f"""
WITH {EVENTS}, {WORDS}, {HISTOGRAM_PREDICTIONS}
SELECT posted_at::DATE AS posted_day, count(*) AS n_events, sqrt(avg((prediction - label) ** 2)) AS rmse
FROM histogram_predictions JOIN documents USING (id)
WHERE label IS NOT NULL AND received_at <= posted_at + INTERVAL 168 HOUR GROUP BY posted_day
"""
