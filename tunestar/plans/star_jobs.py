"""Jobs that load, build and audit the warehouse from the input tables.

Each job takes a session and the folder holding the input tables, builds a
fresh warehouse in the cluster's shared folder and returns a DataFrame over
what it stored or computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.operators.star import artist_rows, conform, song_rows, songplay_rows, time_rows, user_rows
from tunestar.plans import pipeline, reports
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import (ARTISTS, EVENTS_STAGING, SONGPLAYS, SONGS, SONGS_STAGING, TIME, USERS)
from tunestar.session import checkpointed, scratch_path
from tunestar.sources import raw


def fresh_warehouse(spark: SparkSession, label: str, layout: bool = False) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, label), layout=layout)
    wh.create_all()
    return wh


def staged_warehouse(spark: SparkSession, data_dir: str, label: str, events: bool = True,
                     songs: bool = True) -> Warehouse:
    """A fresh warehouse whose staging holds every log_events / song_docs row."""
    wh = fresh_warehouse(spark, label)
    if events:
        wh.append(EVENTS_STAGING, conform(raw.log_events(spark, data_dir), EVENTS_STAGING))
    if songs:
        wh.append(SONGS_STAGING, conform(raw.song_docs(spark, data_dir), SONGS_STAGING))
    return wh


def built_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = staged_warehouse(spark, data_dir, label)
    pipeline.build_star(wh)
    return wh


def _staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All events and song documents in the staging tables' types."""
    return conform(raw.log_events(spark, data_dir), EVENTS_STAGING), conform(raw.song_docs(spark, data_dir), SONGS_STAGING)


def _fact(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The songplays fact without ids, stored once for a report that reads it more than once."""
    return checkpointed(songplay_rows(events, songs), "fact")


def build_songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays fact over every log event and song document."""
    wh = staged_warehouse(spark, data_dir, "songplays")
    pipeline.build_songplays(wh)
    return wh.read(SONGPLAYS)


def build_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension over every log event."""
    wh = staged_warehouse(spark, data_dir, "users", songs=False)
    wh.append(USERS, user_rows(wh.read(EVENTS_STAGING)))
    return wh.read(USERS)


def build_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs dimension over every song document."""
    wh = staged_warehouse(spark, data_dir, "songs", events=False)
    wh.append(SONGS, song_rows(wh.read(SONGS_STAGING)))
    return wh.read(SONGS)


def build_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists dimension over every song document."""
    wh = staged_warehouse(spark, data_dir, "artists", events=False)
    wh.append(ARTISTS, artist_rows(wh.read(SONGS_STAGING)))
    return wh.read(ARTISTS)


def build_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension, read from the stored songplays fact."""
    wh = staged_warehouse(spark, data_dir, "time")
    pipeline.build_songplays(wh)
    wh.append(TIME, time_rows(wh.read(SONGPLAYS)))
    return wh.read(TIME)


def build_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added to each star table by one build from full staging."""
    wh = staged_warehouse(spark, data_dir, "star")
    return pipeline.build_star(wh)


def row_count_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of all seven tables after one load and build."""
    return pipeline.row_count_audit(built_warehouse(spark, data_dir, "audit"))


def top_artists_by_gender_job(spark: SparkSession, data_dir: str, gender: str = "F", k: int = 3) -> DataFrame:
    """Top k (artist name, year) pairs by star-join rows of one listener gender."""
    events, songs = _staging(spark, data_dir)
    fact = _fact(events, songs)
    return reports.top_artists_by_gender(fact, artist_rows(songs), time_rows(fact), user_rows(events), gender, k)


def top_songs_by_location_job(spark: SparkSession, data_dir: str, location: str | None = None,
                              k: int = 1) -> DataFrame:
    """Top song in ``location``; by default the location with the most fact rows."""
    events, songs = _staging(spark, data_dir)
    fact = _fact(events, songs)
    where = location if location is not None else reports.busiest_location(fact)
    return reports.top_songs_by_location(fact, song_rows(songs), where, k)


def top_songs_per_location_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most played titles in every listener location, over the star schema."""
    events, songs = _staging(spark, data_dir)
    return reports.top_songs_per_location(songplay_rows(events, songs), song_rows(songs), k)


def top_artists_per_gender_year_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The top (artist name, year) pairs for every listener gender value."""
    events, songs = _staging(spark, data_dir)
    fact = _fact(events, songs)
    return reports.top_artists_per_gender_year(fact, artist_rows(songs), time_rows(fact), user_rows(events), k)


def plays_by_release_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-join rows per release decade of the matched song."""
    events, songs = _staging(spark, data_dir)
    return reports.plays_by_release_decade(songplay_rows(events, songs), song_rows(songs))


def artist_geo_grid_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-join rows and artists per one-degree cell of artist coordinates."""
    events, songs = _staging(spark, data_dir)
    return reports.artist_geo_grid_plays(songplay_rows(events, songs), artist_rows(songs))


def run_etl_job(spark: SparkSession, data_dir: str, reset: bool = False) -> DataFrame:
    """The whole run on a fresh warehouse; returns the row-count audit."""
    wh = fresh_warehouse(spark, "run")
    result = pipeline.run_etl(wh, raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir), reset=reset)
    return result.audit


def rerun_without_reset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after two whole runs without a reset in between."""
    wh = fresh_warehouse(spark, "rerun")
    events, songs = raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir)
    pipeline.run_etl(wh, events, songs, reset=False)
    return pipeline.run_etl(wh, events, songs, reset=False).audit


def load_events_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good rows of the raw log lines, with path and line number."""
    wh = fresh_warehouse(spark, "load-events")
    return pipeline.load_events(wh, raw.log_lines(spark, data_dir)).loaded


def load_events_jsonpaths_job(spark: SparkSession, data_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Typed good rows of the raw log lines, each column read by its JSON path."""
    wh = fresh_warehouse(spark, "load-events")
    paths = paths or [f"$['{name}']" for name in EVENTS_STAGING.names]
    return pipeline.load_events(wh, raw.log_lines(spark, data_dir), jsonpaths=paths).loaded


def load_songs_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good rows of the raw song files, with their path."""
    wh = fresh_warehouse(spark, "load-songs")
    return pipeline.load_songs(wh, raw.song_files(spark, data_dir)).loaded


def load_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and rejected counts of one load of the raw lines and files."""
    wh = fresh_warehouse(spark, "load-staging")
    return pipeline.load_staging(wh, raw.log_lines(spark, data_dir), raw.song_files(spark, data_dir))
