"""Readers for the raw inputs: parsed tables, log files and song files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.operators.joins import fits_broadcast
from tunestar.schemas import LOG_EVENTS, LOG_LINES, SONG_DOCS, SONG_FILES
from tunestar.session import checkpointed

_SCHEMAS = {"log_events": LOG_EVENTS, "song_docs": SONG_DOCS, "log_lines": LOG_LINES, "song_files": SONG_FILES}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<data_dir>/<name>.parquet``.

    Known inputs are read with their declared schema, so no inference job
    runs and only the columns a query selects are scanned.
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_docs")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_files")


def _whole_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, text) per file under ``root`` at any depth, decoded as UTF-8."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select(F.col("path"), F.decode(F.col("content"), "UTF-8").alias("text"))
    )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON log files under ``root`` (any depth) as (path, line_no, text).

    Large files are read by many tasks, a block each.  The lines of every block are counted, and the sum over the
    blocks before it gives its first line number.  A final line break does not create an extra line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace("value", r"\r\z", "").alias("text"))
    lines = checkpointed(lines, "lines")   # later readings could cut the files into other blocks
    blocks = lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = checkpointed(
        blocks.select("path", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("start")), "blocks")
    # One row per block, sent to the lines: a shuffle by block would bring all lines of a block into one task.
    starts = F.broadcast(starts) if fits_broadcast(starts) else starts
    return lines.join(starts, ["path", "block"]).select("path", (F.col("row") + F.col("start")).alias("line_no"), "text")


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw song JSON files under ``root`` (any folder depth) as (path, body)."""
    return _whole_files(spark, root).withColumnRenamed("text", "body")
