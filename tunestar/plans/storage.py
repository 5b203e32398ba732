"""Jobs over the stored tables: a reset of the schema, erasure and export of listeners, and a profile of all columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.joins import matching
from tunestar.operators.partitions import partitions_for
from tunestar.plans import pipeline
from tunestar.plans.star_jobs import built_warehouse
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import ALL_TABLES, EVENTS_STAGING, SONGPLAYS, TIME, USERS
from tunestar.session import checkpointed, scratch_path

CANCELLED_PAGE = "Cancellation Confirmation"


def _row_counts(wh: Warehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in wh.counts().collect()}


def reset_schema(wh: Warehouse) -> DataFrame:
    """Drop all tables with their data and create them empty.

    Returns per table ``table_name``, ``rows_dropped``, ``rows_left`` and ``files_left``, the data files that are still
    in the table's folder.
    """
    before = _row_counts(wh)
    pipeline.reset_schema(wh)
    after = _row_counts(wh)
    return wh.spark.createDataFrame(
        [(s.name, before[s.name], after[s.name], wh.data_files(s)) for s in ALL_TABLES],
        "table_name string, rows_dropped bigint, rows_left bigint, files_left bigint")


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """``user_id`` of every listener who confirmed a cancellation."""
    return events.where((F.col("page") == CANCELLED_PAGE) & (F.col("userId") != "")).select(
        F.col("userId").alias("user_id")).distinct()


def erase_listeners(wh: Warehouse, listeners: DataFrame | None = None) -> DataFrame:
    """Rewrite the tables as if no event of the ``listeners`` (``user_id``) had ever been loaded.

    By default these are all who confirmed a cancellation.  Other rows keep their values, ids included.  Each table
    is written anew without the erased rows and the old one is dropped with its files.  The events are rewritten
    last, so a repeat after a stop finds the same listeners.  Returns per table ``table_name``, ``rows_removed`` and
    ``rows_left``.
    """
    before = _row_counts(wh)
    ids = checkpointed((cancelled_listeners(wh.read(EVENTS_STAGING)) if listeners is None else listeners)
                       .select("user_id").distinct(), "listeners")
    wh.replace(SONGPLAYS, matching(wh.with_batches(SONGPLAYS), ids, "user_id", wanted=False))
    wh.replace(TIME, wh.with_batches(TIME).join(wh.read(SONGPLAYS).select("start_time").distinct(), "start_time", "left_semi"))
    wh.replace(USERS, matching(wh.with_batches(USERS), ids, "user_id", wanted=False))
    wh.replace(EVENTS_STAGING, matching(wh.with_batches(EVENTS_STAGING), ids.withColumnRenamed("user_id", "userId"), "userId", wanted=False))
    after = _row_counts(wh)
    return wh.spark.createDataFrame([(s.name, before[s.name] - after[s.name], after[s.name]) for s in ALL_TABLES],
                                    "table_name string, rows_removed bigint, rows_left bigint")


def export_listeners(wh: Warehouse, path: str, listeners: DataFrame | None = None) -> DataFrame:
    """Write what the stored tables hold about each of the ``listeners`` (``user_id``) to files of their own.

    By default these are all who confirmed a cancellation.  Each has a folder ``user_id=...`` under ``path``.  Returns
    ``user_id``, ``table_name`` and ``record``, one stored row as JSON with all its columns.
    """
    ids = checkpointed((cancelled_listeners(wh.read(EVENTS_STAGING)) if listeners is None else listeners)
                       .select("user_id").distinct(), "listeners")
    parts = []
    for spec, key in ((EVENTS_STAGING, "userId"), (SONGPLAYS, "user_id"), (USERS, "user_id")):
        record = F.to_json(F.struct(*spec.names), {"ignoreNullFields": "false", "timeZone": "UTC"})
        rows = matching(wh.read(spec), ids.withColumnRenamed("user_id", key), key)   # before any row becomes text
        parts.append(rows.select(F.col(key).alias("user_id"), F.lit(spec.name).alias("table_name"), record.alias("record")))
    records = parts[0].union(parts[1]).union(parts[2])
    # One file for most listeners; those with many records are split over several tasks.
    tasks = max(wh.spark.sparkContext.defaultParallelism, partitions_for(records.count()))
    dealt = records.repartitionByRange(tasks, "user_id", F.xxhash64("record"))
    dealt.write.partitionBy("user_id").parquet(path)
    return wh.spark.read.schema("user_id string, table_name string, record string").parquet(path).select(
        "user_id", "table_name", "record")


def profile_tables(wh: Warehouse) -> DataFrame:
    """Rows, nulls and distinct values of every column of the seven tables, with its declared type.

    The tables are read by their names in the catalog, as any other session would.  Each column is read alone and its equal values
    are counted together before they are sent, so a column with one value costs no more than others.
    """
    spark, parts, declared = wh.spark, [], []
    for spec in ALL_TABLES:
        wh.create(spec)
        types = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE {wh.name(spec)}").collect() if r["col_name"] in spec.names}
        for i, name in enumerate(spec.names, 1):
            declared.append((spec.name, name, i, types[name]))
            counts = spark.table(wh.name(spec)).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(counts.agg(
                F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
                F.count("value").alias("distinct_values")).select(F.lit(spec.name).alias("table_name"), F.lit(i).alias("position"), "*"))
    columns = spark.createDataFrame(declared, "table_name string, column_name string, position int, data_type string")
    return columns.join(reduce(DataFrame.union, parts), ["table_name", "position"]).select(
        "table_name", "column_name", "position", "data_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_values")])


def reset_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped and files left per table after resetting a built warehouse."""
    return reset_schema(built_warehouse(spark, data_dir, "reset"))


def erase_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and left per table after erasing all listeners who cancelled."""
    return erase_listeners(built_warehouse(spark, data_dir, "erase"))


def export_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row about the listeners who cancelled, as JSON, each listener's in files of their own."""
    return export_listeners(built_warehouse(spark, data_dir, "export"), scratch_path(spark, "listener-files"))


def profile_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every column of the seven tables after one whole run."""
    return profile_tables(built_warehouse(spark, data_dir, "profile"))
