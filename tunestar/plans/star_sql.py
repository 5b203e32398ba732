"""Reference SQL (DuckDB dialect) for the star builds and reports.

Each statement reads the input tables as views named ``log_events`` and
``song_docs`` and states what the corresponding job returns.  The tests run
them with DuckDB and compare the results with the Spark jobs.
"""

# Staging and star tables of one run over every input row, as CTEs.
STAR_CTES = """
WITH es AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS SMALLINT) AS itemInSession, lastName,
         CAST(length AS DECIMAL(9,5)) AS length, level, location, method, page,
         CAST(registration AS DECIMAL(14,1)) AS registration, CAST(sessionId AS SMALLINT) AS sessionId,
         song, CAST(status AS SMALLINT) AS status, ts, userAgent, userId
  FROM log_events),
ss AS (
  SELECT artist_id, CAST(artist_latitude AS DECIMAL(9,6)) AS artist_latitude, artist_location,
         CAST(artist_longitude AS DECIMAL(9,6)) AS artist_longitude, artist_name,
         CAST(duration AS DECIMAL(9,5)) AS duration, CAST(num_songs AS SMALLINT) AS num_songs,
         song_id, title, CAST(year AS SMALLINT) AS year
  FROM song_docs),
fact AS (
  SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level,
         s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM es e JOIN ss s ON e.song = s.title),
songplays AS (
  SELECT CAST(row_number() OVER (ORDER BY start_time, user_id, song_id, artist_id, session_id,
                                 level NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT)
           AS songplay_id, *
  FROM fact),
users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM es WHERE firstName IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM ss),
"time" AS (
  SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day,
         CAST(weekofyear(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month,
         CAST(year(start_time) AS SMALLINT) AS year, dayofweek(start_time) IN (2, 3, 4, 5, 6) AS weekday
  FROM (SELECT DISTINCT start_time FROM songplays)),
counts AS (
  SELECT 'events_staging' AS table_name, (SELECT count(*) FROM es) AS row_count
  UNION ALL SELECT 'songs_staging', (SELECT count(*) FROM ss)
  UNION ALL SELECT 'songplays', (SELECT count(*) FROM songplays)
  UNION ALL SELECT 'users', (SELECT count(*) FROM users)
  UNION ALL SELECT 'songs', (SELECT count(*) FROM songs)
  UNION ALL SELECT 'artists', (SELECT count(*) FROM artists)
  UNION ALL SELECT 'time', (SELECT count(*) FROM "time"))
"""

SONGPLAYS_SQL = STAR_CTES + "SELECT * FROM songplays"
USERS_SQL = STAR_CTES + "SELECT * FROM users"
SONGS_SQL = STAR_CTES + "SELECT * FROM songs"
ARTISTS_SQL = STAR_CTES + "SELECT * FROM artists"
TIME_SQL = STAR_CTES + 'SELECT * FROM "time"'
ROW_COUNTS_SQL = STAR_CTES + "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts"
STAR_ROWS_ADDED_SQL = STAR_CTES + (
    "SELECT table_name, CAST(row_count AS BIGINT) AS rows_added FROM counts "
    "WHERE table_name NOT IN ('events_staging', 'songs_staging')"
)
# Two runs without a reset: staging, dimensions and time doubled; the second
# title join sees doubled staging on both sides, adding four times the fact.
RERUN_COUNTS_SQL = STAR_CTES + (
    "SELECT table_name, CAST(CASE WHEN table_name = 'songplays' THEN 5 ELSE 2 END * row_count AS BIGINT) "
    "AS row_count FROM counts"
)

TOP_ARTISTS_BY_GENDER_SQL = STAR_CTES + """
SELECT a.name, t.year, count(*) AS reproductions
FROM songplays sp
JOIN artists a ON a.artist_id = sp.artist_id
JOIN "time" t ON t.start_time = sp.start_time
JOIN users u ON u.user_id = sp.user_id
WHERE u.gender = 'F'
GROUP BY a.name, t.year
ORDER BY reproductions DESC, a.name ASC NULLS FIRST, t.year ASC NULLS FIRST
LIMIT 3
"""

# The song report's default location: the one with the most fact rows.
TOP_SONGS_BY_LOCATION_SQL = STAR_CTES + """
, busiest AS (
  SELECT location FROM songplays WHERE location IS NOT NULL
  GROUP BY location ORDER BY count(*) DESC, location ASC LIMIT 1)
SELECT s.title, sp.location, count(*) AS reproductions
FROM songplays sp JOIN songs s ON s.song_id = sp.song_id
WHERE sp.location = (SELECT location FROM busiest)
GROUP BY s.title, sp.location
ORDER BY reproductions DESC, s.title ASC NULLS FIRST
LIMIT 1
"""

TOP_SONGS_PER_LOCATION_SQL = STAR_CTES + """
, c AS (
  SELECT sp.location, s.title, count(*) AS reproductions
  FROM songplays sp JOIN songs s ON s.song_id = sp.song_id
  WHERE sp.location IS NOT NULL
  GROUP BY sp.location, s.title),
r AS (
  SELECT location, CAST(row_number() OVER (PARTITION BY location
                         ORDER BY reproductions DESC, title ASC NULLS FIRST) AS INTEGER) AS rank,
         title, reproductions
  FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_ARTISTS_PER_GENDER_YEAR_SQL = STAR_CTES + """
, c AS (
  SELECT u.gender, a.name, t.year, count(*) AS reproductions
  FROM songplays sp
  JOIN artists a ON a.artist_id = sp.artist_id
  JOIN "time" t ON t.start_time = sp.start_time
  JOIN users u ON u.user_id = sp.user_id
  WHERE u.gender IS NOT NULL
  GROUP BY u.gender, a.name, t.year),
r AS (
  SELECT gender, CAST(row_number() OVER (PARTITION BY gender
                       ORDER BY reproductions DESC, name ASC NULLS FIRST, year ASC NULLS FIRST) AS INTEGER) AS rank,
         name, year, reproductions
  FROM c)
SELECT * FROM r WHERE rank <= 3
"""

PLAYS_BY_RELEASE_DECADE_SQL = STAR_CTES + """
SELECT CAST(CASE WHEN s.year > 0 THEN (s.year // 10) * 10 END AS INTEGER) AS decade, count(*) AS reproductions
FROM songplays sp JOIN songs s ON s.song_id = sp.song_id
GROUP BY 1
"""

ARTIST_GEO_GRID_PLAYS_SQL = STAR_CTES + """
SELECT CAST(floor(a.latitude) AS INTEGER) AS lat_cell, CAST(floor(a.longitude) AS INTEGER) AS lon_cell,
       count(*) AS reproductions, count(DISTINCT a.artist_id) AS artists
FROM songplays sp JOIN artists a ON a.artist_id = sp.artist_id
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
GROUP BY 1, 2
"""
