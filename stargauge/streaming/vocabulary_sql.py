"""DuckDB reference SQL for the streaming word statistics after the entire feed has been processed."""

from stargauge.plans.steps_sql import EVENTS, FREQUENCIES, WORDS

FEED_FREQUENCIES_SQL = f"WITH {EVENTS}, {FREQUENCIES} SELECT bucket, doc_freq, n_documents, idf FROM frequencies"

UNKNOWN_WORDS_SQL = f"""
WITH {EVENTS}, {WORDS}
SELECT word, count(*) AS n_tokens, count(DISTINCT id) AS n_events, min(received_at)::DATE AS first_day,
       count(*) >= 5 AS trainable
FROM words JOIN documents USING (id) ANTI JOIN word_vectors USING (word) GROUP BY word
"""
