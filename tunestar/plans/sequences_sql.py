"""Reference SQL (DuckDB dialect) for the ordered-sequence jobs."""

SESSIONIZE_BY_GAP_SQL = """
WITH e AS (SELECT userId, ts, page FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY userId, sid
"""

USER_LEVEL_HISTORY_SQL = """
WITH e AS (SELECT userId, level, ts FROM log_events WHERE userId <> '' AND level IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, level)),
p AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS period FROM f),
g AS (SELECT userId, period, any_value(level) AS level, min(ts) AS valid_from, count(*) AS events
      FROM p GROUP BY 1, 2)
SELECT userId AS user_id, level, make_timestamp(valid_from * 1000) AS valid_from,
       make_timestamp(lead(valid_from) OVER (PARTITION BY userId ORDER BY period) * 1000) AS valid_to, events
FROM g
"""

LEVEL_CHANGES_SQL = """
WITH e AS (SELECT userId, level, ts FROM log_events WHERE userId <> '' AND level IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT userId, ts, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS from_level,
             level AS to_level FROM e)
SELECT userId AS user_id, make_timestamp(ts * 1000) AS changed_at, from_level, to_level
FROM f WHERE from_level IS NOT NULL AND from_level <> to_level
"""

SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL),
t AS (SELECT lag(song) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, song) AS from_song,
             song AS to_song FROM p)
SELECT from_song, to_song, count(*) AS transitions FROM t WHERE from_song IS NOT NULL GROUP BY 1, 2
"""
