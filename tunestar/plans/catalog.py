"""Catalog quality: how song documents and logged titles fit together.

The songplays fact matches events to documents on the exact title, so these
jobs explain its size and gaps: titles no play names, plays that match no
title, titles held by several songs, and artists or songs whose documents
disagree.  Each job aggregates before it joins, so only one row per title or
id crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.text import fold_title
from tunestar.functions.timeparts import utc_date
from tunestar.schemas import PLAY_PAGE
from tunestar.sources import raw


def _plays(events: DataFrame) -> DataFrame:
    return events.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull())


def artist_catalog_stats(docs: DataFrame) -> DataFrame:
    """Songs, documents, release-year range, mean duration and names per artist."""
    files = docs.where(F.col("artist_id").isNotNull()).distinct()  # copies of one file collapse
    return files.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("doc_path").alias("documents"),
        F.min(F.when(F.col("year") > 0, F.col("year"))).cast("int").alias("min_year"),
        F.max(F.when(F.col("year") > 0, F.col("year"))).cast("int").alias("max_year"),
        F.avg("duration").alias("avg_duration"),
        F.countDistinct("artist_name").alias("names"),
    )


def played_titles(events: DataFrame) -> DataFrame:
    """Plays, listeners and the title per distinct logged song string."""
    return _plays(events).groupBy("song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


def catalog_titles(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("title").isNotNull()).select("title").distinct()


def songs_never_played(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct (song_id, title) documents whose title no play names."""
    named = _plays(events).select(F.col("song").alias("title")).distinct()
    per_song = docs.where(F.col("title").isNotNull()).groupBy("song_id", "title").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return per_song.join(named, "title", "left_anti").select("song_id", "title", "documents")


def unmatched_plays(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Logged titles that equal no catalog title exactly, with plays and listeners."""
    titles = catalog_titles(docs).withColumnRenamed("title", "song")
    return played_titles(events).join(titles, "song", "left_anti")


def normalized_title_matches(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalog titles that unmatched logged titles equal after trimming and case folding."""
    unmatched = unmatched_plays(events, docs).select("song", "plays", fold_title("song").alias("key"))
    titles = catalog_titles(docs).select("title", fold_title("title").alias("key"))
    return unmatched.join(titles, "key").select("song", "title", "plays")


def ambiguous_titles(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Titles held by two or more song ids, with the fact rows their plays add."""
    held = (
        docs.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.countDistinct("song_id").alias("songs"),
            F.countDistinct("artist_id").alias("artists"),
            F.count(F.lit(1)).alias("documents"),
        )
        .where(F.col("songs") >= 2)
    )
    plays = _plays(events).groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("plays"))
    return held.join(plays, "title", "left").select(
        "title", "songs", "artists", "documents",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        (F.coalesce("plays", F.lit(0)) * F.col("documents")).cast("bigint").alias("fact_rows"),
    )


def artist_variants(docs: DataFrame) -> DataFrame:
    """Artists whose documents disagree on name, location or coordinates."""
    variants = (
        docs.where(F.col("artist_id").isNotNull())
        .select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
    )
    return (
        variants.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.countDistinct("artist_name").alias("names"),
            (F.countDistinct("artist_location")
             + F.max(F.col("artist_location").isNull().cast("int"))).cast("bigint").alias("locations"),
        )
        .where(F.col("variants") >= 2)
    )


def song_id_conflicts(docs: DataFrame) -> DataFrame:
    """Song ids whose documents disagree on title, artist, year or duration."""
    tuples = (
        docs.where(F.col("song_id").isNotNull())
        .groupBy("song_id", "title", "artist_id", "year", F.round("duration", 5).alias("d5"))
        .agg(F.count(F.lit(1)).alias("documents"), F.countDistinct("doc_path").alias("paths"))
    )
    return (
        tuples.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("documents").cast("bigint").alias("documents"),
            F.sum("paths").cast("bigint").alias("paths"),
        )
        .where(F.col("variants") >= 2)
    )


def duplicate_song_docs(docs: DataFrame) -> DataFrame:
    """Document paths stored more than once (the copies are identical)."""
    return (
        docs.groupBy("doc_path")
        .agg(F.first("song_id").alias("song_id"), F.first("title").alias("title"),
             F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def title_match_conflicts(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Title-only matches split by whether logged artist and length agree with the document.

    Agreement depends only on (title, artist, length at 5 decimals) on the
    event side and (title, artist_name, duration at 5 decimals) on the
    document side, so both sides are first reduced to those groups with their
    row counts; the join then pairs groups, and pairs are the products of
    the counts.  An event group counts its rows once for every agreement
    combination it reaches.
    """
    ev = events.where(F.col("song").isNotNull()).groupBy(
        F.col("song").alias("title"), "artist", F.col("length").cast("decimal(38,5)").alias("len5")
    ).agg(F.count(F.lit(1)).alias("e_n"))
    dv = docs.where(F.col("title").isNotNull()).groupBy(
        "title", "artist_name", F.col("duration").cast("decimal(38,5)").alias("dur5")
    ).agg(F.count(F.lit(1)).alias("d_n"))
    pairs = ev.join(dv, "title").select(
        "title", "artist", "len5", "e_n", "d_n",
        F.coalesce(F.col("artist") == F.col("artist_name"), F.lit(False)).alias("artist_agrees"),
        F.coalesce(F.col("len5") == F.col("dur5"), F.lit(False)).alias("length_agrees"),
    )
    per_group = pairs.groupBy("title", "artist", "len5", "artist_agrees", "length_agrees").agg(
        F.first("e_n").alias("e_n"), F.sum("d_n").alias("d_n"))
    return per_group.groupBy("artist_agrees", "length_agrees").agg(
        F.sum(F.col("e_n") * F.col("d_n")).cast("bigint").alias("pairs"),
        F.sum("e_n").cast("bigint").alias("events"),
    )


def monthly_song_statement(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Plays and paid plays per UTC month and credited song.

    Re-delivered events count once.  A play is credited to the song of the same title and artist whose duration is
    closest to the logged length (ties to the smallest ``song_id``), or to a null song if there is none.  Plays are
    counted per month, title, artist and length first, so the join sees each such combination once.
    """
    def seconds(c: str) -> Column:
        return F.col(c).try_cast("decimal(38,5)")

    plays = events.where(F.col("page") == PLAY_PAGE).distinct().groupBy(
        F.trunc(utc_date("ts"), "month").alias("month"), "song", "artist", seconds("length").alias("length")).agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"))
    songs = docs.where(F.col("song_id").isNotNull()).groupBy(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), seconds("duration").alias("duration")).agg(
        F.min("song_id").alias("song_id"))
    apart = F.abs(F.col("length") - F.col("duration"))
    nearest = F.min(F.when(F.col("song_id").isNotNull(), F.struct(apart.isNull(), apart, "song_id"))).alias("nearest")
    credited = plays.join(songs, ["song", "artist"], "left").groupBy(
        "month", "song", "artist", "length", "plays", "paid_plays").agg(nearest)
    return credited.groupBy("month", F.col("nearest.song_id").alias("song_id")).agg(
        F.sum("plays").alias("plays"), F.sum("paid_plays").alias("paid_plays"))


# Jobs over the input folder.

def artist_catalog_stats_job(spark, data_dir):
    return artist_catalog_stats(raw.song_docs(spark, data_dir))


def songs_never_played_job(spark, data_dir):
    return songs_never_played(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def unmatched_plays_job(spark, data_dir):
    return unmatched_plays(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def normalized_title_matches_job(spark, data_dir):
    return normalized_title_matches(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def ambiguous_titles_job(spark, data_dir):
    return ambiguous_titles(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def artist_variants_job(spark, data_dir):
    return artist_variants(raw.song_docs(spark, data_dir))


def song_id_conflicts_job(spark, data_dir):
    return song_id_conflicts(raw.song_docs(spark, data_dir))


def duplicate_song_docs_job(spark, data_dir):
    return duplicate_song_docs(raw.song_docs(spark, data_dir))


def title_match_conflicts_job(spark, data_dir):
    return title_match_conflicts(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def monthly_song_statement_job(spark, data_dir):
    """Monthly plays credited to exactly one catalog song each, with the paid share."""
    return monthly_song_statement(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))
