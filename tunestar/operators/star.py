"""Star-schema builders: pure DataFrame transforms from staging to the star.

``events`` is an events_staging-shaped DataFrame and ``songs`` a
songs_staging-shaped one.  Each builder returns exactly the rows its table
receives; required columns carry a guard that fails the job on a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.checks import conformed, required
from tunestar.functions.timeparts import DEFAULT_WEEKDAY_DAYS, calendar_columns, start_time
from tunestar.operators.joins import DEFAULT_BROADCAST_BYTES, fits_broadcast, skew_split_join, with_possible_partner
from tunestar.schemas import ARTISTS, SONGPLAYS, TableSpec
from tunestar.session import checkpointed


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast every column of ``df`` to the spec's declared type and width.

    Missing columns become nulls; a value that does not fit fails the job.
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        value = F.col(c.name) if c.name in present else F.lit(None)
        cols.append(conformed(value, c, spec.name))
    return df.select(*cols)


def counted_documents(songs: DataFrame) -> DataFrame:
    """The song documents that differ in what the fact takes from them, each with its number of ``copies``.

    A catalog that was loaded more than once is then matched as one.
    """
    return checkpointed(songs.groupBy("title", "song_id", "artist_id").agg(F.count(F.lit(1)).alias("copies")), "documents")


def _counted(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "copies"]


def title_matches(events: DataFrame, songs: DataFrame,
                  max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, hot_share: float = 0.01) -> DataFrame:
    """Every event paired with every song document of exactly the same title.

    Only the columns the fact needs are read, and ``copies`` if the documents have been counted.  The catalog side is broadcast
    when its measured size allows; otherwise events whose title the catalog lacks are
    mostly filtered out first, both sides shuffle on the title, and titles holding at least ``hot_share`` of the events are salted so
    that no single task receives a hot title's events.
    """
    e = events.select("ts", "userId", "level", "sessionId", "location", "userAgent", "song").where(
        F.col("song").isNotNull()
    )
    s = songs.select("title", "song_id", "artist_id", *_counted(songs)).where(F.col("title").isNotNull())
    if fits_broadcast(s, max_broadcast_bytes):
        return e.join(F.broadcast(s), e["song"] == s["title"], "inner")
    return skew_split_join(with_possible_partner(e, "song", s, "title"), s, "song", "title", hot_share)


def songplay_rows(events: DataFrame, songs: DataFrame,
                  max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, check=required) -> DataFrame:
    """The songplays fact without its surrogate id.

    From :func:`counted_documents` each row stands for as many equal ones as its ``copies`` say.
    ``check`` guards the required columns, here and in the builders below; ``unchecked`` lets nulls pass.
    """
    t = SONGPLAYS.name
    j = title_matches(events, songs, max_broadcast_bytes)
    return j.select(
        check(start_time(F.col("ts")), t, "start_time").alias("start_time"),
        check(F.col("userId"), t, "user_id").alias("user_id"),
        F.col("level"),
        check(F.col("song_id"), t, "song_id").alias("song_id"),
        check(F.col("artist_id"), t, "artist_id").alias("artist_id"),
        check(F.col("sessionId"), t, "session_id").cast("smallint").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *_counted(j),
    )


def user_rows(events: DataFrame, check=required) -> DataFrame:
    """Distinct (user, names, gender, level) tuples of events with a first name."""
    return (
        events.where(F.col("firstName").isNotNull())
        .select(
            check(F.col("userId"), "users", "user_id").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def song_rows(songs: DataFrame) -> DataFrame:
    """Distinct song tuples of all song documents, played or not."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artist_rows(songs: DataFrame, check=required) -> DataFrame:
    """Distinct artist tuples of all song documents, the artist_ prefix dropped."""
    return songs.select(
        check(F.col("artist_id"), ARTISTS.name, "artist_id").alias("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_rows(songplays: DataFrame, weekday_days=DEFAULT_WEEKDAY_DAYS) -> DataFrame:
    """Calendar parts of each distinct play second of the fact."""
    distinct_times = songplays.select("start_time").distinct()
    return distinct_times.select("start_time", *calendar_columns(F.col("start_time"), weekday_days))


def conformed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a star table cast to its declared types, widths checked."""
    return conform(df, spec)
