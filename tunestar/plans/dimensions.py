"""Upserted dimensions, physical layouts and the partitioned fact.

* ``merge_users``: a current users dimension keyed by user id, attributes
  from each listener's latest event.
* ``merge_song_catalog``: one current row per song id, taken from the
  document with the greatest path, merged the same way.
* ``write_staging_layout``: staging and dimension tables stored in buckets of
  their distribution keys and ordered by their sort keys.
* ``write_songplays_partitioned``: the fact in year/month folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions.timeparts import ms_timestamp, timestamp_date
from tunestar.operators.partitions import partitions_for
from tunestar.operators.star import artist_rows, conform, song_rows
from tunestar.plans import pipeline
from tunestar.plans.star_jobs import fresh_warehouse, staged_warehouse
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import ARTISTS, BIG, EVENTS_STAGING, SONGPLAYS, SONGS, SONGS_STAGING, Column, S, TableSpec
from tunestar.session import scratch_path
from tunestar.sources import raw

USERS_CURRENT = TableSpec("users_current", (
    Column("user_id", S), Column("first_ms", BIG), Column("last_ms", BIG), Column("log_file", S), Column("first_name", S),
    Column("last_name", S), Column("gender", S), Column("level", S), Column("location", S)))
SONGS_CURRENT = TableSpec("songs_current", (
    Column("song_id", S), Column("doc_path", S), Column("title", S), Column("artist_id", S), Column("year", T.IntegerType()),
    Column("duration", T.DoubleType())))

# What decides between a listener's events, and between a song's documents: the greatest value, column by column.
_LATEST_EVENT = ["last_ms", "log_file", "first_name", "last_name", "gender", "level", "location"]
_CURRENT_DOC = ["doc_path", "title", "artist_id", "year", "duration"]


def merge_users(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Merge log events into the stored users dimension and return it.

    Each listener's attributes come from the latest event; of several at the same time, from the one with the greatest log
    file, then names, gender, level and location.  So batches can come in any order, split or repeated.
    """
    batch = events.where((F.col("userId") != "") & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("ts").alias("first_ms"), F.col("ts").alias("last_ms"), "log_file",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level", "location")
    merged = wh.read(USERS_CURRENT).unionByName(batch).groupBy("user_id").agg(
        F.min("first_ms").alias("first_ms"), F.max(F.struct(*_LATEST_EVENT)).alias("latest"))
    wh.replace(USERS_CURRENT, merged.select("user_id", "first_ms", "latest.*"))
    return wh.read(USERS_CURRENT)


def users_view(state: DataFrame) -> DataFrame:
    return state.select("user_id", "first_name", "last_name", "gender", "level", "location",
                        ms_timestamp("first_ms").alias("first_seen"), ms_timestamp("last_ms").alias("last_seen"))


def merge_song_catalog(wh: Warehouse, docs: DataFrame) -> DataFrame:
    """Merge song documents into the stored catalog and return it: per song the document with the greatest path.

    Documents without a song id are left out; of several under one path, the one with the greatest title, artist, year and
    duration counts.
    """
    merged = wh.read(SONGS_CURRENT).unionByName(docs.where("song_id is not null").select(*SONGS_CURRENT.names)).groupBy(
        "song_id").agg(F.max(F.struct(*_CURRENT_DOC)).alias("current"))
    wh.replace(SONGS_CURRENT, merged.select("song_id", "current.*"))
    return wh.read(SONGS_CURRENT)


def write_staging_layout(wh: Warehouse, events: DataFrame, docs: DataFrame) -> DataFrame:
    """Store staging, songs and artists in a warehouse with a layout; return their row counts."""
    wh.append(EVENTS_STAGING, conform(events, EVENTS_STAGING))
    wh.append(SONGS_STAGING, conform(docs, SONGS_STAGING))
    staged = wh.read(SONGS_STAGING)
    wh.append(SONGS, song_rows(staged))
    wh.append(ARTISTS, artist_rows(staged))
    return wh.counts([EVENTS_STAGING, SONGS_STAGING, SONGS, ARTISTS])


def write_songplays_partitioned(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact under year=/month= folders of start_time (UTC); return rows per folder."""
    day = timestamp_date("start_time")
    # Ranges of time: a task writes to few folders, and a busy month is split over many tasks.
    dealt = fact.repartitionByRange(partitions_for(fact.count()), "start_time", "songplay_id")
    dealt.withColumn("year", F.year(day)).withColumn("month", F.month(day)).write.partitionBy(
        "year", "month").parquet(path)
    stored = fact.sparkSession.read.parquet(path)
    return stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"))


def merge_users_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users dimension: attributes from each listener's latest event."""
    return users_view(merge_users(Warehouse(spark, scratch_path(spark, "users-dim")), raw.log_events(spark, data_dir)))


def merge_song_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song catalog with one current row per song id."""
    return merge_song_catalog(Warehouse(spark, scratch_path(spark, "song-catalog")), raw.song_docs(spark, data_dir))


def write_staging_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of staging, songs and artists stored clustered and sorted by their keys."""
    wh = fresh_warehouse(spark, "layout", layout=True)
    return write_staging_layout(wh, raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def write_songplays_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year/month folder of the partitioned songplays fact."""
    wh = staged_warehouse(spark, data_dir, "partitioned")
    pipeline.build_songplays(wh)
    return write_songplays_partitioned(wh.read(SONGPLAYS), scratch_path(spark, "songplays-by-month"))
