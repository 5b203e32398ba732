"""Session helpers: the shared folder for lineage cuts and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session.  Only a local-mode session without
    the setting gets a private folder; on a cluster an unset value is an error,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunestar-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark).rstrip('/')}/tunestar/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, label: str = "cut"):
    """Cut a DataFrame's lineage: write it once as a Parquet table in the
    shared folder and read it back.

    One job computes the rows (a reliable RDD checkpoint would compute them
    twice and store Java-serialized rows); later stages and retries read the
    columnar copy instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one computation keeps in the shared folder until it has ended.

    ``keep`` cuts a lineage like :func:`checkpointed`; ``free`` deletes tables that later steps don't read any
    more, and leaving the ``with`` block deletes the rest.  Only folders that this object wrote are deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self._kept: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = scratch_path(self.spark, self.label)
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._kept.append((table, path))
        return table

    def free(self, *tables: DataFrame) -> None:
        for table, path in [kept for kept in self._kept if any(kept[0] is t for t in tables)]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._kept = [kept for kept in self._kept if kept[0] is not table]

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.free(*[table for table, _ in self._kept])


def write_partition(df: DataFrame, path: str, batch: str | int) -> None:
    """Store rows as one batch of the Parquet table at ``path``, in place of an earlier attempt at it.

    Each batch is a partition.  Spark puts a partition in place once all of it is written, so repeating a
    batch after a stop at any point leaves each of its rows once.
    """
    df.withColumn("batch", F.lit(batch)).write.mode("overwrite").partitionBy("batch").option(
        "partitionOverwriteMode", "dynamic").parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows that :func:`write_partition` stored at ``path``, and their ``batch``; none if there are no batches yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names, "batch")
    except AnalysisException:   # nothing was stored yet
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("string"))
