"""DuckDB reference SQL for the product rating aggregates after the entire feed has been processed."""

from stargauge.plans.steps_sql import (
    EMBEDDING_PREDICTIONS,
    EVENTS,
    LATEST_EVENTS,
    WORDS,
)

PRODUCT_RATINGS_SQL = f"""
WITH {EVENTS}, {LATEST_EVENTS}, {WORDS}, {EMBEDDING_PREDICTIONS}
SELECT product_id, count(*) AS n_reviews, avg(prediction) AS mean_prediction, avg(label) AS mean_rating
FROM embedding_predictions JOIN documents USING (id) SEMI JOIN latest USING (event_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""
