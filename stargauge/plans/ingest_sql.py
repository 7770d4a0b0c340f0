"""DuckDB reference queries for the ingestion jobs."""

from stargauge.plans.steps_sql import IS_BLANK, LABEL, RECORDS, SPLIT, YEAR

TYPED_REVIEWS_SQL = f"""
WITH {RECORDS}
SELECT file_name, overall, review_text, review_time, {YEAR} AS review_year, {SPLIT} AS split FROM records
"""

LINE_STATUSES_SQL = f"""
WITH {RECORDS}
SELECT lines.line_id, lines.file_name,
       CASE WHEN {IS_BLANK} THEN 'blank' WHEN records.line_id IS NULL THEN 'malformed'
            WHEN {LABEL} IS NULL THEN 'no_rating' WHEN {YEAR} IS NULL THEN 'no_year'
            WHEN review_text IS NULL THEN 'no_text' ELSE 'ok' END AS status
FROM review_lines AS lines LEFT JOIN records ON lines.line_id = records.line_id
"""

FIELD_TYPES_SQL = f"""
WITH {RECORDS}
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_records, count(DISTINCT file_name) AS n_files
FROM members GROUP BY ALL
"""

RECORD_NUMBERS_SQL = f"""
SELECT line_id, file_name, row_number() OVER (ORDER BY file_name, line_id) - 1 AS record_index
FROM review_lines WHERE NOT {IS_BLANK}
"""
