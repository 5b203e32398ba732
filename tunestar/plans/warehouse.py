"""The staging and star tables, as managed tables of Spark's catalog.

A warehouse is one database.  Its tables are plain Parquet tables that any session
can query by name (``spark.table("music.users")``), partitioned by the batch that brought
their rows in.  An append overwrites its batch's partition, so repeating a batch after
a stop at any point leaves each of its rows once.  ``DROP TABLE`` frees a table's storage, whichever
session wrote it.  Text columns are ``VARCHAR``, so Spark itself refuses longer values.

With ``layout`` the tables are bucketed by their distribution key and sorted by their sort key within
each bucket: joins and aggregations on the distribution key then need no shuffle.

Tables outlive the application if the session's catalog does (a Hive metastore, for example).
"""

from __future__ import annotations

import uuid
from functools import reduce
from zlib import crc32

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.partitions import partitions_for
from tunestar.schemas import ALL_TABLES, APPLIED_FILES, TABLES, Column, TableSpec

BUCKETS = 32
_REWRITTEN = "_rewritten"
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
#: Batches whose files a task keeps open at once while a table is rewritten.
OPEN_BATCHES = 8


def _spec(table) -> TableSpec:
    return table if isinstance(table, TableSpec) else TABLES[table]


def _declared(column: Column) -> str:
    return f"`{column.name}` " + (f"VARCHAR({column.width})" if column.width else column.dtype.simpleString())


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, layout: bool = False, database: str | None = None,
                 buckets: int = BUCKETS):
        """``root`` is the database's folder; ``database`` its name (default: one made from the folder)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.buckets = buckets
        self.database = database or f"warehouse_{crc32(self.root.encode()):08x}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def name(self, table) -> str:
        """The table's name in the catalog."""
        return f"`{self.database}`.`{_spec(table).name}`"

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def _create(self, spec: TableSpec, name: str) -> None:
        columns = ", ".join(_declared(c) for c in spec.columns)
        key = spec.dist_key or spec.sort_key
        layout = f" CLUSTERED BY (`{key}`) SORTED BY (`{spec.sort_key or key}`) INTO {self.buckets} BUCKETS" if self.layout and key else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch STRING) USING parquet PARTITIONED BY (batch){layout}")

    def _rewritten(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.name}{_REWRITTEN}`"

    def create(self, table) -> None:
        """Create the table with no rows unless it already exists."""
        spec = _spec(table)
        if not self._exists(self.name(spec)) and self._exists(self._rewritten(spec)):   # a replacement stopped half way
            self.spark.sql(f"ALTER TABLE {self._rewritten(spec)} RENAME TO {self.name(spec)}")
        self._create(spec, self.name(spec))

    def create_all(self) -> None:
        for spec in ALL_TABLES:
            self.create(spec)

    def drop(self, table) -> None:
        """Drop the table, if there is one, and free its storage."""
        for name in (self._rewritten(_spec(table)), self.name(table)):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def reset(self, table) -> None:
        """Drop the table and create it empty."""
        self.drop(table)
        self.create(table)

    def reset_all(self) -> None:
        for spec in ALL_TABLES:
            self.reset(spec)
        self.drop(APPLIED_FILES)

    def data_files(self, table) -> int:
        """Data files in the table's folder."""
        try:
            return self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
                "pathGlobFilter", "*.parquet").load(f"{self.root}/{_spec(table).name}").count()
        except AnalysisException:   # no such folder
            return 0

    def read(self, table) -> DataFrame:
        return self.with_batches(table).drop("batch")

    def with_batches(self, table) -> DataFrame:
        """The table's rows with the ``batch`` that brought them in."""
        self.create(table)
        self.spark.catalog.refreshTable(self.name(table))   # other sessions may have changed it
        return self.spark.table(self.name(table))

    def read_batch(self, table, batch: str) -> DataFrame:
        return self.with_batches(table).where(F.col("batch") == batch).drop("batch")

    def read_other_batches(self, table, batch: str) -> DataFrame:
        return self.with_batches(table).where(F.col("batch") != batch).drop("batch")

    def count(self, table) -> int:
        return self.read(table).count()

    def _laid_out(self, rows: DataFrame, spec: TableSpec) -> DataFrame:
        """Few files per bucket: each task gets rows of one or a few buckets, and a bucket with many rows is split over tasks."""
        key = spec.dist_key or spec.sort_key
        if not self.layout or not key:
            return rows
        return rows.repartitionByRange(max(self.buckets, partitions_for(rows.count())), F.pmod(F.hash(key), F.lit(self.buckets)),
                                       F.xxhash64(*spec.names))

    def append(self, table, df: DataFrame, batch: str | None = None) -> str:
        """Store rows as ``batch``, in place of what an earlier attempt stored under that name.

        Columns are taken by name.  ``df`` must not read the same table.  Returns the name of the batch.
        """
        spec, batch = _spec(table), batch or uuid.uuid4().hex
        self.create(spec)
        rows = df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
        rows.sparkSession.sql(   # micro-batches of a stream come with a session of their own
            f"INSERT OVERWRITE TABLE {self.name(spec)} PARTITION (batch = {{batch}}) SELECT * FROM {{rows}}",
            batch=batch, rows=self._laid_out(rows, spec))
        return batch

    def _insert_batches(self, rows: DataFrame, name: str) -> None:
        """Insert rows of several batches; a task sorts its rows by batch only if they are of more than ``OPEN_BATCHES``."""
        conf = rows.sparkSession.conf
        before = conf.get(_WRITERS)
        conf.set(_WRITERS, str(max(OPEN_BATCHES, int(before))))
        try:
            rows.write.insertInto(name)
        finally:
            conf.set(_WRITERS, before)

    def replace(self, table, rows: DataFrame) -> None:
        """Give the table other rows, which may be computed from its present ones.

        They are written to a second table first, which then takes the old one's place, so a stop leaves either
        the old rows or the new ones.  Rows with a column ``batch`` keep it.
        """
        spec = _spec(table)
        self.create(spec)
        name = self._rewritten(spec)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._create(spec, name)
        if "batch" not in rows.columns:
            rows = rows.withColumn("batch", F.lit("merged"))
        self._insert_batches(self._laid_out(rows.select(*spec.names, "batch"), spec), name)
        self.spark.sql(f"DROP TABLE {self.name(spec)}")
        self.create(spec)

    def counts(self, tables=ALL_TABLES) -> DataFrame:
        """(table_name, row_count) for each table, 0 for an empty one."""
        return reduce(DataFrame.unionByName, [
            self.read(spec).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(_spec(spec).name).alias("table_name"), "row_count")
            for spec in tables])
