"""Reference SQL (DuckDB dialect) for the upserted dimensions and layouts."""

from tunestar.plans.star_sql import STAR_CTES

MERGE_USERS_DIMENSION_SQL = """
WITH e AS (SELECT * FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, log_file DESC) AS rn,
             min(ts) OVER (PARTITION BY userId) AS first_ms, max(ts) OVER (PARTITION BY userId) AS last_ms
      FROM e)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, location,
       make_timestamp(first_ms * 1000) AS first_seen, make_timestamp(last_ms * 1000) AS last_seen
FROM r WHERE rn = 1
"""

WRITE_STAGING_LAYOUT_SQL = STAR_CTES + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
WHERE table_name IN ('events_staging', 'songs_staging', 'songs', 'artists')
"""

WRITE_SONGPLAYS_PARTITIONED_SQL = STAR_CTES + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS rows
FROM songplays GROUP BY 1, 2
"""
