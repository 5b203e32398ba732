"""Reference SQL (DuckDB dialect) for the charts and reviews over ``log_events``."""

_ROWS = "(SELECT DISTINCT * FROM log_events)"
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"

WEEKLY_SONG_CHART_SQL = f"""
WITH counts AS (
  SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week, artist, song, count(*) AS plays
  FROM {_ROWS} WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, artist, song) AS position FROM counts
  QUALIFY position <= 100)
SELECT c.week, c.position, c.artist, c.song, c.plays, p.position AS previous_position,
       (SELECT min(h.position) FROM chart h WHERE h.artist = c.artist AND h.song = c.song AND h.week <= c.week) AS peak_position,
       (SELECT count(*) FROM chart h WHERE h.artist = c.artist AND h.song = c.song AND h.week <= c.week) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.artist = c.artist AND p.song = c.song AND p.week = c.week - 7
"""

SONG_FEEDBACK_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, * FROM {_ROWS} WHERE userId <> '' AND ts IS NOT NULL),
plays AS (SELECT * FROM e WHERE page = 'NextSong'),
matched AS (
  SELECT r.page, p.artist, p.song FROM e r JOIN plays p
  ON p.userId = r.userId AND p.sessionId IS NOT DISTINCT FROM r.sessionId AND p.ts <= r.ts
  WHERE r.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.ts DESC, p.itemInSession DESC NULLS LAST, p.song DESC NULLS LAST,
                             p.artist DESC NULLS LAST) = 1),
every AS (SELECT page, artist, song FROM plays UNION ALL SELECT * FROM matched)
SELECT artist, song, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM every GROUP BY 1, 2
"""

SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (SELECT DISTINCT userId, sessionId, song FROM log_events WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT userId, sessionId FROM heard)),
songs AS (SELECT song, count(*) AS n FROM heard GROUP BY 1),
pairs AS (
  SELECT a.song, b.song AS other_song, count(*) AS sessions FROM heard a JOIN heard b
  ON a.userId = b.userId AND a.sessionId IS NOT DISTINCT FROM b.sessionId AND a.song <> b.song GROUP BY 1, 2)
SELECT p.song, p.other_song, p.sessions, p.sessions / s.n AS confidence, (p.sessions / s.n) / (o.n / total.n) AS lift
FROM pairs p JOIN songs s ON s.song = p.song JOIN songs o ON o.song = p.other_song, total WHERE p.sessions * 500 >= total.n
"""

LISTENER_YEAR_REVIEW_SQL = f"""
WITH p AS (
  SELECT userId AS user_id, CAST(year({_DAY}) AS INTEGER) AS year, {_DAY} AS day, length, artist, song
  FROM {_ROWS} WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
runs AS (
  SELECT user_id, year, day - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY day) AS INTEGER) AS run
  FROM (SELECT DISTINCT user_id, year, day FROM p)),
streaks AS (SELECT user_id, year, max(n) AS longest FROM (SELECT user_id, year, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL),
artists AS (SELECT user_id, year, artist FROM p WHERE artist IS NOT NULL GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artist) = 1),
songs AS (SELECT user_id, year, song FROM p WHERE song IS NOT NULL GROUP BY 1, 2, 3
          QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, song) = 1)
SELECT p.user_id, p.year, count(*) AS plays, coalesce(sum(p.length) FILTER (NOT isnan(p.length)), 0) AS listen_seconds,
       count(DISTINCT p.artist) AS artists, count(DISTINCT p.song) AS songs, any_value(a.artist) AS top_artist,
       any_value(s.song) AS top_song, any_value(k.longest) AS longest_streak
FROM p LEFT JOIN artists a USING (user_id, year) LEFT JOIN songs s USING (user_id, year) JOIN streaks k USING (user_id, year)
GROUP BY 1, 2
"""
