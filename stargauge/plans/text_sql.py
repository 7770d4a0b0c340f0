"""DuckDB reference queries for the tokenisation and vocabulary jobs."""

from stargauge.plans.steps_sql import CONTENT_WORDS, CORPUS, REVIEWS, WORDS

TOKEN_CORPUS_SQL = f"""
WITH {CORPUS}
SELECT id AS corpus_id, len(tokens)::INTEGER AS n_tokens, coalesce(array_to_string(tokens, ' '), '') AS tokens_text
FROM documents
"""

KEPT_TOKENS_SQL = f"""
WITH {REVIEWS}, {CONTENT_WORDS}
SELECT review_id, len(tokens)::INTEGER AS n_tokens, count(word)::INTEGER AS n_kept,
       coalesce(string_agg(word, ' ' ORDER BY position), '') AS kept_text
FROM documents LEFT JOIN content_words USING (id) GROUP BY 1, 2
"""

CORPUS_VOCABULARY_SQL = f"""
WITH {CORPUS}, {WORDS}
SELECT word, count(*) AS n_tokens, count(DISTINCT id) AS n_texts, count(*) >= 5 AS trainable FROM words GROUP BY word
"""

CONTEXT_PAIRS_SQL = f"""
WITH {CORPUS}, {WORDS},
frequent AS (SELECT * FROM words QUALIFY count(*) OVER (PARTITION BY word) >= 5),
closed_up AS (SELECT id, word, row_number() OVER (PARTITION BY id ORDER BY position) AS place FROM frequent),
reach AS (SELECT id, word, place + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS place FROM closed_up)
SELECT reach.word, closed_up.word AS context_word, count(*) AS n_pairs
FROM reach JOIN closed_up USING (id, place) GROUP BY ALL
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH {REVIEWS}, {WORDS},
per_review AS (
    SELECT id, coalesce(review_year, 0) AS review_year, count(words.word) AS n,
           count(word_vectors.word) AS n_vector, count(word_clusters.word) AS n_cluster
    FROM documents LEFT JOIN words USING (id)
    LEFT JOIN word_vectors ON words.word = word_vectors.word LEFT JOIN word_clusters ON words.word = word_clusters.word
    GROUP BY 1, 2)
SELECT review_year, count(*) AS n_reviews, sum(n)::BIGINT AS n_tokens,
       sum(n_vector)::BIGINT AS n_vector_tokens, sum(n_cluster)::BIGINT AS n_cluster_tokens,
       count(*) FILTER (n_vector = 0) AS n_reviews_no_vector, count(*) FILTER (n_cluster = 0) AS n_reviews_no_cluster
FROM per_review GROUP BY review_year
"""
