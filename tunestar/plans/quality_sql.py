"""Reference SQL (DuckDB dialect) for the data-quality checks."""

_WIDTH = "count(*) FILTER (WHERE length({c}) > {n})"
_SMALL = "count(*) FILTER (WHERE {c} NOT BETWEEN -32768 AND 32767)"
_DEC = "count(*) FILTER (WHERE TRY_CAST({c} AS DECIMAL({p},{s})) IS NULL AND {c} IS NOT NULL)"

_EVENT_CHECKS = [
    ("artist", _WIDTH.format(c="artist", n=200)),
    ("auth", _WIDTH.format(c="auth", n=50)),
    ("firstName", _WIDTH.format(c="firstName", n=20)),
    ("gender", _WIDTH.format(c="gender", n=10)),
    ("itemInSession", _SMALL.format(c="itemInSession")),
    ("lastName", _WIDTH.format(c="lastName", n=20)),
    ("length", _DEC.format(c="length", p=9, s=5)),
    ("level", _WIDTH.format(c="level", n=20)),
    ("location", _WIDTH.format(c="location", n=100)),
    ("method", _WIDTH.format(c="method", n=10)),
    ("page", _WIDTH.format(c="page", n=50)),
    ("registration", _DEC.format(c="registration", p=14, s=1)),
    ("sessionId", _SMALL.format(c="sessionId")),
    ("song", _WIDTH.format(c="song", n=200)),
    ("status", _SMALL.format(c="status")),
    ("ts", "count(*) FILTER (WHERE false)"),
    ("userAgent", _WIDTH.format(c="userAgent", n=300)),
    ("userId", _WIDTH.format(c="userId", n=10)),
]
_SONG_CHECKS = [
    ("artist_id", _WIDTH.format(c="artist_id", n=50)),
    ("artist_latitude", _DEC.format(c="artist_latitude", p=9, s=6)),
    ("artist_location", _WIDTH.format(c="artist_location", n=200)),
    ("artist_longitude", _DEC.format(c="artist_longitude", p=9, s=6)),
    ("artist_name", _WIDTH.format(c="artist_name", n=200)),
    ("duration", _DEC.format(c="duration", p=9, s=5)),
    ("num_songs", _SMALL.format(c="num_songs")),
    ("song_id", _WIDTH.format(c="song_id", n=50)),
    ("title", _WIDTH.format(c="title", n=200)),
    ("year", _SMALL.format(c="year")),
]


def _violation_counts(table: str, source: str, checks) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
        f"CAST((SELECT {expr} FROM {source}) AS BIGINT) AS violations"
        for name, expr in checks
    )


VALIDATE_STAGING_TYPES_SQL = (
    _violation_counts("events_staging", "log_events", _EVENT_CHECKS) + " UNION ALL "
    + _violation_counts("songs_staging", "song_docs", _SONG_CHECKS)
)

REQUIRED_COLUMN_VIOLATIONS_SQL = """
WITH j AS (SELECT e.ts, e.userId, e.sessionId, d.song_id, d.artist_id
           FROM log_events e JOIN song_docs d ON e.song = d.title)
SELECT 'songplays' AS table_name, 'start_time' AS column_name, (SELECT count(*) FROM j WHERE ts IS NULL) AS null_rows
UNION ALL SELECT 'songplays', 'user_id', (SELECT count(*) FROM j WHERE userId IS NULL)
UNION ALL SELECT 'songplays', 'song_id', (SELECT count(*) FROM j WHERE song_id IS NULL)
UNION ALL SELECT 'songplays', 'artist_id', (SELECT count(*) FROM j WHERE artist_id IS NULL)
UNION ALL SELECT 'songplays', 'session_id', (SELECT count(*) FROM j WHERE sessionId IS NULL)
UNION ALL SELECT 'users', 'user_id',
  (SELECT count(*) FROM log_events WHERE firstName IS NOT NULL AND userId IS NULL)
UNION ALL SELECT 'users', 'first_name', 0
UNION ALL SELECT 'artists', 'artist_id', (SELECT count(*) FROM song_docs WHERE artist_id IS NULL)
"""
