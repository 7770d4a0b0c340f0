"""DuckDB SQL equivalents of the jobs that use stored clusters and centres."""

NEAREST_CENTRES_SQL = """
SELECT word, nearest.centre_id, nearest.sq_distance
FROM (SELECT word, (
          SELECT min({'key': round(d, 9), 'centre_id': centre_id, 'sq_distance': d})
          FROM (SELECT centre_id, list_distance(vector::DOUBLE[], centre) ** 2 AS d FROM cluster_centres)) AS nearest
      FROM word_vectors)
WHERE nearest IS NOT NULL
"""

CLUSTER_MEMBERS_SQL = """
SELECT cluster_index, count(*) AS n_words, string_agg(word, ' ' ORDER BY word) AS words
FROM word_clusters GROUP BY cluster_index
"""

CLUSTER_PREVIEW_SQL = f"{CLUSTER_MEMBERS_SQL} ORDER BY cluster_index LIMIT 10"

CLUSTER_COHESION_SQL = """
WITH elements AS (
    SELECT cluster_index, word, generate_subscripts(vector, 1) AS dim, unnest(vector)::DOUBLE AS element
    FROM word_clusters JOIN word_vectors USING (word)),
gaps AS (SELECT *, element - avg(element) OVER (PARTITION BY cluster_index, dim) AS gap FROM elements),
distances AS (SELECT cluster_index, word, sum(gap ** 2) AS distance FROM gaps GROUP BY ALL)
SELECT cluster_index, count(*) AS n_members, sum(distance) AS sq_error,
       first(word ORDER BY round(distance, 9), word) AS central_word
FROM distances GROUP BY cluster_index
"""
