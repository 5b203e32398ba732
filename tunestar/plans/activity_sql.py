"""Reference SQL (DuckDB dialect) for the listener activity analytics.

``log_events`` is the input table as a view; days and hours are UTC.
"""

# UTC timestamp with milliseconds and UTC date of the epoch-millisecond ts.
_TS = "make_timestamp(ts * 1000)"
_DAY = f"CAST({_TS} AS DATE)"

PLAYS_PER_DAY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(DISTINCT CASE WHEN userId <> '' AND sessionId IS NOT NULL THEN userId || '|' || sessionId END) AS sessions
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, level, count(DISTINCT userId) AS active_users
FROM log_events WHERE userId <> '' AND level IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(isodow({_TS}) AS INTEGER) AS iso_dow, CAST(hour({_TS}) AS INTEGER) AS hour, count(*) AS plays
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_ARTISTS_BY_GENDER_EVENTS_SQL = f"""
SELECT artist, CAST(year({_TS}) AS INTEGER) AS year, count(*) AS plays
FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL AND gender = 'F'
GROUP BY 1, 2
ORDER BY plays DESC, artist, year NULLS FIRST
LIMIT 3
"""

LISTENING_TIME_PER_USER_DAY_SQL = f"""
SELECT userId AS user_id, {_DAY} AS day, count(*) AS plays, sum(length) AS listen_seconds,
       count(DISTINCT song) AS distinct_songs
FROM log_events WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_LISTENERS_SQL = """
WITH c AS (SELECT userId AS user_id, count(*) AS events FROM log_events WHERE userId <> '' GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
             events / (SELECT count(*) FROM log_events) AS share FROM c)
SELECT * FROM r WHERE rank <= 10
"""

NEW_USERS_PER_DAY_SQL = """
SELECT CAST(make_timestamp(first_ts * 1000) AS DATE) AS day, count(*) AS new_users
FROM (SELECT userId, min(ts) AS first_ts FROM log_events WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH e AS (SELECT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
           FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
cohort AS (SELECT userId, min(week) AS cohort_week FROM e GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1),
active AS (SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, e.week) // 7 AS INTEGER) AS week_offset,
                  count(DISTINCT e.userId) AS active_users
           FROM e JOIN cohort c USING (userId) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active_users FROM active a JOIN sizes s USING (cohort_week)
"""

PAID_SHARE_BY_LOCATION_SQL = """
SELECT location, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM log_events WHERE page = 'NextSong' AND location IS NOT NULL
GROUP BY 1
"""

ADS_PER_FREE_LISTENER_DAY_SQL = f"""
SELECT userId AS user_id, {_DAY} AS day, count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM log_events WHERE userId <> '' AND ts IS NOT NULL AND level = 'free'
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE page IN ('Roll Advert', 'NextSong')) > 0
"""

UPGRADE_CONVERSIONS_SQL = """
WITH e AS (SELECT * FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
u AS (SELECT userId, min(ts) AS first_seen, min(ts) FILTER (WHERE page = 'Submit Upgrade') AS first_upgrade
      FROM e GROUP BY 1 HAVING min(ts) FILTER (WHERE page = 'Submit Upgrade') IS NOT NULL)
SELECT u.userId AS user_id, make_timestamp(u.first_seen * 1000) AS first_seen,
       make_timestamp(u.first_upgrade * 1000) AS first_upgrade,
       (SELECT count(*) FROM e WHERE e.userId = u.userId AND e.page = 'NextSong' AND e.ts < u.first_upgrade)
         AS plays_before,
       CAST(floor((u.first_upgrade - u.first_seen) / 86400000) AS INTEGER) AS days_to_upgrade
FROM u
"""

CHURNED_USERS_SQL = """
WITH e AS (SELECT * FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
c AS (SELECT userId, min(ts) AS cancelled FROM e WHERE page = 'Cancellation Confirmation' GROUP BY 1),
lv AS (SELECT c.userId, min(e.level) AS level FROM c JOIN e ON e.userId = c.userId
       AND e.page = 'Cancellation Confirmation' AND e.ts = c.cancelled GROUP BY 1)
SELECT c.userId AS user_id, make_timestamp(c.cancelled * 1000) AS cancelled_at, lv.level,
       count(*) FILTER (WHERE e.page = 'NextSong') AS plays,
       count(DISTINCT CAST(make_timestamp(e.ts * 1000) AS DATE)) AS active_days,
       count(*) FILTER (WHERE e.ts > c.cancelled) AS events_after
FROM c JOIN lv USING (userId) JOIN e ON e.userId = c.userId
GROUP BY c.userId, c.cancelled, lv.level
"""

PAGE_STATUS_COUNTS_SQL = """
SELECT page, auth, method, status, count(*) AS events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM log_events GROUP BY 1, 2, 3, 4
"""

PLAYS_BY_STATE_SQL = r"""
WITH p AS (SELECT userId, location FROM log_events
           WHERE page = 'NextSong' AND location IS NOT NULL AND contains(location, ',')),
codes AS (SELECT userId, list_distinct(list_filter(
            list_transform(string_split(split_part(location, ',', -1), '-'),
                           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
            lambda x: x <> '')) AS codes
          FROM p),
s AS (SELECT userId, unnest(codes) AS state FROM codes)
SELECT state, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM s GROUP BY 1
"""

USER_TOP_SONGS_SQL = """
WITH c AS (SELECT userId AS user_id, song, count(*) AS plays FROM log_events
           WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL GROUP BY 1, 2),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song) AS INTEGER) AS rank,
             song, plays FROM c)
SELECT * FROM r WHERE rank <= 5
"""

USER_SESSIONS_SQL = """
SELECT userId AS user_id, CAST(sessionId AS INTEGER) AS session_id,
       make_timestamp(min(ts) * 1000) AS start_ts, make_timestamp(max(ts) * 1000) AS end_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS songs
FROM log_events WHERE userId <> '' AND ts IS NOT NULL
GROUP BY 1, 2
"""

LATE_EVENTS_SQL = r"""
WITH e AS (SELECT log_file,
                  TRY_CAST(nullif(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS file_day,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS event_day
           FROM log_events)
SELECT log_file, file_day, count(*) AS rows,
       count(*) FILTER (WHERE event_day < file_day) AS late_rows,
       CAST(max(date_diff('day', event_day, file_day)) FILTER (WHERE event_day < file_day) AS INTEGER)
         AS max_days_late,
       count(*) FILTER (WHERE event_day > file_day) AS early_rows
FROM e GROUP BY 1, 2
"""

DEDUPE_LOG_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, log_file, count(*) AS copies
FROM log_events
GROUP BY ALL
"""

SESSION_FUNNEL_SQL = """
WITH s AS (SELECT userId, sessionId,
                  max(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS p,
                  max(CASE WHEN page = 'Thumbs Up' THEN 1 ELSE 0 END) AS t,
                  max(CASE WHEN page IN ('Upgrade', 'Submit Upgrade') THEN 1 ELSE 0 END) AS u
           FROM log_events WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1, 2)
SELECT count(*) AS sessions, CAST(sum(p) AS BIGINT) AS with_play, CAST(sum(t) AS BIGINT) AS with_thumbs_up,
       CAST(sum(u) AS BIGINT) AS with_upgrade, CAST(sum(p * t * u) AS BIGINT) AS with_all
FROM s
"""

ARTIST_PLAYS_BY_HOUR_SQL = f"""
SELECT artist, CAST(hour({_TS}) AS INTEGER) AS hour, count(*) AS plays
FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1, 2
"""

# Every play adds one at its start and takes one away at its end; sums run over all time.
PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT ts, TRY_CAST(length AS DECIMAL(18,5)) AS l
           FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong')),
s AS (SELECT ts AS a, ts + CAST(ceil(l * 1000) AS BIGINT) AS b FROM p WHERE l > 0 AND l <= 9999.99999),
c AS (SELECT a AS ms, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s
      UNION ALL SELECT DISTINCT (b - 1) // 86400000 * 86400000, 0 FROM s),
r AS (SELECT ms, sum(sum(d)) OVER (ORDER BY ms) AS n FROM c GROUP BY ms)
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_plays,
       make_timestamp(arg_min(ms, (-n, ms)) * 1000) AS peak_at
FROM r GROUP BY 1 HAVING max(n) > 0
"""
