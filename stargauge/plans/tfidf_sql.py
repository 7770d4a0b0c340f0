"""DuckDB reference queries for the TF-IDF jobs."""

from stargauge.plans.steps_sql import (
    BUCKETS,
    CONTENT_WORDS,
    FREQUENCIES,
    REVIEWS,
    TERM_COUNTS,
    TFIDF,
)

TERM_COUNTS_SQL = f"WITH {REVIEWS}, {TERM_COUNTS} SELECT id AS review_id, bucket, term_count FROM term_counts"

IDF_WEIGHTS_SQL = f"""
WITH {REVIEWS}, {FREQUENCIES}
SELECT bucket, doc_freq, n_documents AS n_reviews, idf FROM frequencies
"""

TFIDF_VECTORS_SQL = f"WITH {REVIEWS}, {TFIDF} SELECT id AS review_id, bucket, tfidf.tfidf, unit_value FROM tfidf"

TRAIN_ONLY_TFIDF_SQL = f"""
WITH {REVIEWS}, {TERM_COUNTS}
SELECT review_id, bucket, split,
       term_count * ln((SELECT count(*) + 1 FROM documents WHERE split = 'train')
                       / (count(*) FILTER (split = 'train') OVER (PARTITION BY bucket) + 1)) AS tfidf
FROM term_counts JOIN documents USING (id) WHERE split <> 'neither'
"""

TFIDF_SET_SUMMARY_SQL = f"""
WITH {REVIEWS}, {TFIDF}
SELECT review_id, split, label, (count(*) FILTER (tfidf.tfidf <> 0))::INTEGER AS n_nonzero,
       coalesce(sum(tfidf.tfidf), 0) AS value_sum, coalesce(sqrt(sum(tfidf.tfidf ** 2)), 0) AS l2_norm
FROM documents LEFT JOIN tfidf USING (id) WHERE split <> 'neither' GROUP BY review_id, split, label
"""

HASH_COLLISIONS_SQL = f"""
WITH {REVIEWS}, {BUCKETS},
widths AS (SELECT unnest([10, 12, 14, 16, 18, 20]) AS bits),
counted AS (
    SELECT bucket, count(*) AS n_tokens, unnest((SELECT list(bits) FROM widths)) AS bits
    FROM content_words JOIN buckets USING (word) GROUP BY word, bucket),
filled AS (SELECT bits, count(*) AS n, sum(n_tokens) AS n_tokens FROM counted GROUP BY bits, bucket % (1 << bits))
SELECT bits, coalesce(sum(n), 0)::BIGINT AS n_words, count(n) AS n_buckets,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_colliding_words,
       coalesce(sum(n_tokens) FILTER (n > 1), 0)::BIGINT AS n_colliding_tokens,
       coalesce(max(n), 0) AS max_bucket_words
FROM widths LEFT JOIN filled USING (bits) GROUP BY bits
"""

PRODUCT_TOP_TERMS_SQL = f"""
WITH {REVIEWS}, {CONTENT_WORDS},
weights AS (
    SELECT word, ln((SELECT count(*) + 1 FROM documents) / (count(DISTINCT id) + 1)) AS idf
    FROM content_words GROUP BY word),
terms AS (
    SELECT product_id, word, count(*) AS term_count, count(*) * idf AS score
    FROM content_words JOIN documents USING (id) JOIN weights USING (word)
    WHERE product_id IS NOT NULL GROUP BY product_id, word, idf)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, word))::INTEGER AS rank,
       word, term_count, score
FROM terms QUALIFY rank <= 10
"""
