"""Reference SQL (DuckDB dialect) for the catalog-quality jobs."""

ARTIST_CATALOG_STATS_SQL = """
WITH f AS (SELECT DISTINCT * FROM song_docs WHERE artist_id IS NOT NULL)
SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT doc_path) AS documents,
       CAST(min(year) FILTER (WHERE year > 0) AS INTEGER) AS min_year,
       CAST(max(year) FILTER (WHERE year > 0) AS INTEGER) AS max_year,
       avg(duration) AS avg_duration, count(DISTINCT artist_name) AS names
FROM f GROUP BY 1
"""

SONGS_NEVER_PLAYED_SQL = """
SELECT song_id, title, count(*) AS documents FROM song_docs d
WHERE title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM log_events e WHERE e.page = 'NextSong' AND e.song = d.title)
GROUP BY 1, 2
"""

UNMATCHED_PLAYS_SQL = """
SELECT song, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM log_events e
WHERE page = 'NextSong' AND song IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_docs d WHERE d.title = e.song)
GROUP BY 1
"""

AMBIGUOUS_TITLES_SQL = """
WITH h AS (SELECT title, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
                  count(*) AS documents
           FROM song_docs WHERE title IS NOT NULL GROUP BY 1 HAVING count(DISTINCT song_id) >= 2),
p AS (SELECT song AS title, count(*) AS plays FROM log_events WHERE page = 'NextSong' GROUP BY 1)
SELECT h.title, h.songs, h.artists, h.documents, coalesce(p.plays, 0) AS plays,
       coalesce(p.plays, 0) * h.documents AS fact_rows
FROM h LEFT JOIN p USING (title)
"""

ARTIST_VARIANTS_SQL = """
WITH v AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
           FROM song_docs WHERE artist_id IS NOT NULL)
SELECT artist_id, count(*) AS variants, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS locations
FROM v GROUP BY 1 HAVING count(*) >= 2
"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, count(DISTINCT (title, artist_id, year, round(duration, 5))) AS variants, count(*) AS documents,
       count(DISTINCT doc_path) AS paths
FROM song_docs WHERE song_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (title, artist_id, year, round(duration, 5))) >= 2
"""

DUPLICATE_SONG_DOCS_SQL = """
SELECT doc_path, any_value(song_id) AS song_id, any_value(title) AS title, count(*) AS copies
FROM song_docs GROUP BY 1 HAVING count(*) > 1
"""

TITLE_MATCH_CONFLICTS_SQL = """
WITH e AS (SELECT row_number() OVER () AS event_row, song, artist, length FROM log_events WHERE song IS NOT NULL),
p AS (SELECT e.event_row, coalesce(e.artist = d.artist_name, false) AS artist_agrees,
             coalesce(CAST(e.length AS DECIMAL(38,5)) = CAST(d.duration AS DECIMAL(38,5)), false) AS length_agrees
      FROM e JOIN song_docs d ON d.title = e.song)
SELECT artist_agrees, length_agrees, count(*) AS pairs, count(DISTINCT event_row) AS events
FROM p GROUP BY 1, 2
"""

MONTHLY_SONG_STATEMENT_SQL = """
WITH p AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong')),
c AS (SELECT p.n, p.ts, p.level, d.song_id,
             row_number() OVER (PARTITION BY p.n ORDER BY
                 abs(TRY_CAST(p.length AS DECIMAL(18,5)) - TRY_CAST(d.duration AS DECIMAL(18,5))) NULLS LAST, d.song_id) AS r
      FROM p LEFT JOIN song_docs d ON d.title = p.song AND d.artist_name = p.artist)
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, song_id,
       count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM c WHERE r = 1 GROUP BY 1, 2
"""
