"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from tunestar.plans.sequences_sql import LEVEL_CHANGES_SQL, SESSIONIZE_BY_GAP_SQL
from tunestar.plans.star_sql import STAR_CTES

STREAM_LOAD_LOG_FILES_SQL = "SELECT log_file, count(*) AS rows_loaded FROM log_events GROUP BY 1"

STREAM_PLAYS_PER_MINUTE_SQL = """
SELECT make_timestamp((ts // 60000) * 60000 * 1000) AS window_start, count(*) AS plays
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

STREAM_TOP_SONGS_HOURLY_SQL = """
WITH c AS (SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start, song, count(*) AS plays
           FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, song) AS INTEGER)
             AS rank, song, plays FROM c)
SELECT * FROM r WHERE rank <= 3
"""

STREAM_ACTIVE_LISTENERS_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start, count(DISTINCT userId) AS active_users
FROM log_events WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1
"""

STREAM_SESSIONIZE_SQL = SESSIONIZE_BY_GAP_SQL

STREAM_LEVEL_CHANGES_SQL = LEVEL_CHANGES_SQL

STREAM_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM log_events"

STREAM_SONGPLAYS_ENRICH_SQL = STAR_CTES + (
    "SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM fact"
)
