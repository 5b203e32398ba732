"""Data-quality checks run before a load or build would fail on bad data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.checks import does_not_fit
from tunestar.schemas import EVENTS_STAGING, SONGS_STAGING, TableSpec
from tunestar.sources import raw
from tunestar.sources.json_loader import parse_documents


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, violations) for every column of ``spec``:
    rows whose value would not fit the declared type or width."""
    counts = df.agg(*[F.count(F.when(does_not_fit(F.col(c.name), c), 1)).alias(c.name) for c in spec.columns])
    return counts.unpivot([], spec.names, "column_name", "violations").select(
        F.lit(spec.name).alias("table_name"), "column_name", F.col("violations").cast("bigint")
    )


def validate_staging_types(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Type and width violations of parsed events and song documents per staging column."""
    return type_violations(events, EVENTS_STAGING).unionByName(type_violations(docs, SONGS_STAGING))


def required_column_violations(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows that would put a null into each required star column.

    For songplays the rows are title-join pairs; they are counted as sums of
    per-title products, so the join itself never materializes.
    """
    ev = events.where(F.col("song").isNotNull()).groupBy(F.col("song").alias("title")).agg(
        F.count(F.lit(1)).alias("e_all"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("e_ts"),
        F.count(F.when(F.col("userId").isNull(), 1)).alias("e_user"),
        F.count(F.when(F.col("sessionId").isNull(), 1)).alias("e_session"),
    )
    dv = docs.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("d_all"),
        F.count(F.when(F.col("song_id").isNull(), 1)).alias("d_song"),
        F.count(F.when(F.col("artist_id").isNull(), 1)).alias("d_artist"),
    )
    j = ev.join(dv, "title")
    fact = j.agg(
        F.sum(F.col("e_ts") * F.col("d_all")).alias("start_time"),
        F.sum(F.col("e_user") * F.col("d_all")).alias("user_id"),
        F.sum(F.col("e_all") * F.col("d_song")).alias("song_id"),
        F.sum(F.col("e_all") * F.col("d_artist")).alias("artist_id"),
        F.sum(F.col("e_session") * F.col("d_all")).alias("session_id"),
    )
    named = events.where(F.col("firstName").isNotNull())
    users = named.agg(
        F.count(F.when(F.col("userId").isNull(), 1)).alias("user_id"),
        F.count(F.when(F.col("firstName").isNull(), 1)).alias("first_name"),
    )
    artists = docs.agg(F.count(F.when(F.col("artist_id").isNull(), 1)).alias("artist_id"))

    def long(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        return df.unpivot([], cols, "column_name", "null_rows").select(
            F.lit(table).alias("table_name"), "column_name",
            F.coalesce(F.col("null_rows").cast("bigint"), F.lit(0).cast("bigint")).alias("null_rows"),
        )

    parts = [
        long(fact, "songplays", ["start_time", "user_id", "song_id", "artist_id", "session_id"]),
        long(users, "users", ["user_id", "first_name"]),
        long(artists, "artists", ["artist_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def bad_line_counts(lines: DataFrame) -> DataFrame:
    """Per raw log file: lines, empty lines, lines the loader rejects, good lines."""
    parsed = parse_documents(lines, "text", EVENTS_STAGING, ["path"])
    return (
        parsed.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("blank"), 1)).alias("empty_lines"),
            F.count(F.col("reason")).alias("bad_lines"),
        )
        .withColumn("good_lines", F.col("lines") - F.col("empty_lines") - F.col("bad_lines"))
    )


def validate_staging_types_job(spark, data_dir):
    return validate_staging_types(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def required_column_violations_job(spark, data_dir):
    return required_column_violations(raw.log_events(spark, data_dir), raw.song_docs(spark, data_dir))


def bad_line_counts_job(spark, data_dir):
    return bad_line_counts(raw.log_lines(spark, data_dir))


def load_rejection_reasons(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Raw log lines and song files the loaders reject, counted per input and reason.

    Good documents are dropped after counting: a condition on ``reason`` itself would be moved below the parsing
    and parse every document again for each place where the reason mentions a value.
    """
    events = parse_documents(lines, "text", EVENTS_STAGING, ["path"]).select(
        F.lit("log_lines").alias("input"), "reason")
    songs = parse_documents(files, "body", SONGS_STAGING, ["path"]).select(F.lit("song_files").alias("input"),
                                                                          "reason")
    return events.unionByName(songs).groupBy("input", "reason").agg(F.count("reason").alias("rejected")).where("rejected > 0")


def load_rejection_reasons_job(spark, data_dir):
    return load_rejection_reasons(raw.log_lines(spark, data_dir), raw.song_files(spark, data_dir))
