"""DuckDB SQL equivalents of the jobs that use stored word vectors."""

from stargauge.plans.steps_sql import CORPUS, MEAN_VECTORS, REVIEWS, WORDS

_NONZERO = """nonzero AS (
    SELECT word, v, sqrt(list_dot_product(v, v)) AS length FROM (SELECT word, vector::DOUBLE[] AS v FROM word_vectors)
    WHERE list_dot_product(v, v) > 0)"""

VOCABULARY_VECTORS_SQL = f"""
WITH {CORPUS}, {WORDS}
SELECT word, list_sum(vector::DOUBLE[]) AS element_sum,
       sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS l2_norm
FROM word_vectors SEMI JOIN words USING (word)
"""

REVIEW_EMBEDDINGS_SQL = f"""
WITH {REVIEWS}, {WORDS}, {MEAN_VECTORS}
SELECT id AS review_id, dim, n_known, value FROM mean_vectors
"""

PRODUCT_EMBEDDINGS_SQL = f"""
WITH {REVIEWS}, {WORDS}, {MEAN_VECTORS}
SELECT product_id, dim, count(*) AS n_reviews, avg(value) AS value
FROM mean_vectors JOIN documents USING (id) WHERE product_id IS NOT NULL GROUP BY product_id, dim
"""

NEAREST_WORDS_SQL = f"""
WITH {_NONZERO},
query AS (SELECT * FROM nonzero WHERE word = 'pet'),
scored AS (
    SELECT word, list_dot_product(v, (SELECT v FROM query)) / length / (SELECT length FROM query) AS similarity
    FROM nonzero WHERE word <> 'pet')
SELECT (row_number() OVER (ORDER BY round(similarity, 9) DESC, word))::INTEGER AS rank, word, similarity
FROM scored WHERE similarity IS NOT NULL QUALIFY rank <= 40
"""

NEAREST_REVIEWS_SQL = f"""
WITH {REVIEWS}, {WORDS}, {MEAN_VECTORS},
scored AS (
    SELECT id AS review_id, sum(value * element) / nullif(sqrt(sum(value ** 2) * sum(element ** 2)), 0) AS similarity
    FROM mean_vectors JOIN elements USING (dim) WHERE word = 'pet' GROUP BY id)
SELECT (row_number() OVER (ORDER BY round(similarity, 9) DESC, review_id))::INTEGER AS rank, review_id, similarity
FROM scored WHERE similarity IS NOT NULL QUALIFY rank <= 40
"""
