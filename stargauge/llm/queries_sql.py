"""Brute-force DuckDB SQL equivalents of two queries, which enumerate and compare every word window."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWERED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, NULL AS item, {_LOWERED_WORDS} AS words FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, {_LOWERED_WORDS} FROM benchmark),
places AS (
    SELECT doc_id, item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places),
patterns AS (SELECT item, run FROM runs WHERE item IS NOT NULL AND len(run) = least(n_words, 10)),
windows AS (
    SELECT doc_id, start, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM patterns)
    WHERE doc_id IS NOT NULL),
hits AS (SELECT doc_id, item, unnest(range(start, start + len(run))) AS place FROM windows JOIN patterns USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
"""

REPEATED_SUBSTRINGS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
windows AS (
    SELECT *, CASE WHEN start + 35 <= n_words THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (SELECT phrase, true AS is_repeated FROM windows GROUP BY phrase HAVING count(*) > 1),
judged AS (
    SELECT doc_id, word, start,
        count(is_repeated) OVER (PARTITION BY doc_id ORDER BY start ROWS 34 PRECEDING) = 0 AS is_kept
    FROM windows LEFT JOIN repeats USING (phrase)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY start) AS text
    FROM judged WHERE is_kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
