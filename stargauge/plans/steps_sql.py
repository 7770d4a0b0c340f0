"""Common table expressions (CTEs) shared by the `*_sql` modules, in DuckDB's dialect.

Those modules define reference queries that compute each job's expected output from its input tables at
default settings. The queries are not optimised for speed. Tests compare each job with its reference query.
"""

YEAR = "nullif(CAST(nullif(regexp_extract(right(review_time, 4), '[0-9]{4}'), '') AS INTEGER), 0)"
LABEL = "CASE WHEN isfinite(overall) THEN overall END"
SPLIT = f"""CASE WHEN {YEAR} IS NULL OR {LABEL} IS NULL THEN 'neither'
                 WHEN {YEAR} < 2014 THEN 'train' ELSE 'validation' END"""
TOKENS = "list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z]+'), lambda token: lower(token))"

# Base CTEs for the reference queries. Each defines `documents` with `id` and `tokens` columns.
REVIEWS = f"""documents AS (
    SELECT review_id AS id, *, {YEAR} AS review_year, {LABEL} AS label, {SPLIT} AS split, {TOKENS} AS tokens
    FROM reviews)"""
CORPUS = f"documents AS (SELECT corpus_id AS id, {TOKENS} AS tokens FROM review_corpus)"
EVENTS = f"""documents AS (
    SELECT event_id AS id, *, {LABEL} AS label, {TOKENS} AS tokens FROM (SELECT DISTINCT * FROM review_feed))"""

LATEST_EVENTS = """latest AS (
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY posted_at DESC NULLS LAST, event_id DESC) = 1)"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them explicitly outside string literals.
RECORDS = r"""objects AS MATERIALIZED (
    SELECT * FROM review_lines
    WHERE json_valid(raw_line) AND starts_with(trim(raw_line, ' ' || chr(9)), '{')
      AND NOT regexp_matches(regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')),
members AS (
    SELECT line_id, file_name, member.key, member.type, member.value ->> '$' AS text
    FROM objects, json_each(raw_line) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1),
records AS (
    SELECT line_id, objects.file_name,
           TRY_CAST(max(text) FILTER (key = 'overall' AND NOT regexp_matches(text, '(?i)nan|inf|_')) AS DOUBLE)
               AS overall,
           max(text) FILTER (key = 'reviewText') AS review_text,
           max(text) FILTER (key = 'reviewTime') AS review_time
    FROM objects LEFT JOIN members USING (line_id) GROUP BY ALL)"""
IS_BLANK = "trim(raw_line, ' ' || chr(9)) = ''"

WORDS = "words AS (SELECT id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS position FROM documents)"
CONTENT_WORDS = (
    f"{WORDS}, content_words AS (SELECT * FROM words ANTI JOIN stop_words USING (word))"
)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT & 4294967295)::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits} | (({value}) >> {32 - bits})) & 4294967295)"


# MurmurHash3 (x86, 32-bit, seed 42) with its published constants. The last block is the zero-padded tail.
BUCKETS = f"""{CONTENT_WORDS},
blocks AS (
    SELECT word, list_transform(range(length(word) // 4 + 1), lambda b: list_sum(
        list_transform(range(4), lambda i: ascii(substr(word, 4 * b + i + 1, 1))::BIGINT << (8 * i)))::BIGINT) AS plain
    FROM (SELECT DISTINCT word FROM content_words)),
scrambled AS (
    SELECT word, list_transform(plain, lambda k: {_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)}) AS ks
    FROM blocks),
absorbed AS (
    SELECT word, xor(xor(list_reduce(list_prepend(42::BIGINT, ks[:len(ks) - 1]),
        lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) & 4294967295), ks[-1]), length(word)) AS h
    FROM scrambled),
mixed AS (SELECT word, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM absorbed),
remixed AS (SELECT word, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed),
buckets AS (SELECT word, (xor(h, h >> 16) % 1048576)::INTEGER AS bucket FROM remixed)"""

TERM_COUNTS = f"""{BUCKETS},
term_counts AS (
    SELECT id, bucket, count(*)::INTEGER AS term_count FROM content_words JOIN buckets USING (word) GROUP BY ALL)"""

FREQUENCIES = f"""{TERM_COUNTS},
frequencies AS (
    SELECT *, ln((n_documents + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT bucket, count(*) AS doc_freq, (SELECT count(*) FROM documents) AS n_documents
          FROM term_counts GROUP BY bucket))"""

TFIDF = f"""{FREQUENCIES},
tfidf AS (
    SELECT *, coalesce(tfidf / nullif(sqrt(sum(tfidf ** 2) OVER (PARTITION BY id)), 0), 0) AS unit_value
    FROM (SELECT id, bucket, term_count * idf AS tfidf FROM term_counts JOIN frequencies USING (bucket)))"""

TFIDF_PREDICTIONS = f"""{TFIDF},
tfidf_predictions AS (
    SELECT id, coalesce(sum(unit_value * weight), 0) AS prediction
    FROM documents LEFT JOIN tfidf USING (id)
    LEFT JOIN linear_weights ON model_name = 'tfidf' AND feature_index = bucket GROUP BY id)"""

# The CTEs below must be preceded by `WORDS` or a fragment that includes it.
MEAN_VECTORS = """elements AS (
    SELECT word, (generate_subscripts(vector, 1) - 1)::INTEGER AS dim, unnest(vector)::DOUBLE AS element
    FROM word_vectors),
mean_vectors AS (
    SELECT id, dim, count(*)::INTEGER AS n_known, avg(element) AS value
    FROM words JOIN elements USING (word) GROUP BY ALL)"""

EMBEDDING_PREDICTIONS = f"""{MEAN_VECTORS},
embedding_predictions AS (
    SELECT id, n_known, coalesce(sum(value * weight), 0) AS prediction
    FROM mean_vectors LEFT JOIN linear_weights ON model_name = 'embedding' AND feature_index = dim GROUP BY ALL)"""

CLUSTER_SHARES = """shares AS (
    SELECT *, (sum(token_count) OVER whole)::INTEGER AS n_known, token_count / sum(token_count) OVER whole AS share
    FROM (SELECT id, cluster_index, count(*)::INTEGER AS token_count
          FROM words JOIN word_clusters USING (word) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY id))"""

HISTOGRAMS = f"""{CLUSTER_SHARES},
histograms AS (
    SELECT id, n_known, string_agg(cluster_index || ':' || token_count, ' ' ORDER BY cluster_index) AS histogram
    FROM shares GROUP BY id, n_known)"""

HISTOGRAM_PREDICTIONS = f"""{CLUSTER_SHARES},
histogram_predictions AS (
    SELECT id, n_known, coalesce(sum(share * weight), 0) AS prediction
    FROM shares LEFT JOIN linear_weights ON model_name = 'histogram' AND feature_index = cluster_index GROUP BY ALL)"""

# Requires WITH RECURSIVE.
LEAVES = f"""{CLUSTER_SHARES},
walks AS (
    SELECT id, unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) AS node_id
    FROM (SELECT DISTINCT id FROM shares)
    UNION ALL
    SELECT id, CASE WHEN coalesce(share, 0) <= threshold THEN left_id ELSE right_id END
    FROM walks JOIN forest_nodes USING (node_id) LEFT JOIN shares USING (id, cluster_index)
    WHERE leaf_value IS NULL AND cluster_index IS NOT NULL AND threshold IS NOT NULL),
leaves AS (
    SELECT id, tree_id, max(leaf_value) AS leaf_value FROM walks JOIN forest_nodes USING (node_id) GROUP BY ALL)"""
