"""DuckDB reference SQL for the result of streaming ingestion once all files have been processed."""

from stargauge.plans.steps_sql import IS_BLANK, RECORDS, SPLIT

FILE_OUTCOMES_SQL = f"""
WITH {RECORDS}, splits AS (SELECT line_id, {SPLIT} AS split FROM records)
SELECT file_name, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'validation') AS n_validation,
       count(*) FILTER (split = 'neither') AS n_neither, count(*) FILTER (split IS NULL) AS n_rejected
FROM review_lines LEFT JOIN splits USING (line_id) WHERE NOT {IS_BLANK} GROUP BY file_name
"""
