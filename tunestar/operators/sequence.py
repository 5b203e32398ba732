"""Row-to-row logic along an order inside groups, safe for hot groups.

A window partitioned by the group would put a whole group (say, a listener
with a third of all events) into one task.  Here the rows are instead
range-partitioned on (group, order) keys, so one big group spreads over many
contiguous partitions.  Each partition is scanned in order with a window
keyed by its partition id, and the only information that crosses partition
borders (the last row of each partition, the last segment start) lives in a
table with one row per partition: its size is bounded by the partition
count, never by the data, so it is broadcast.

The scanned rows are materialized once with a checkpoint in the shared
folder: partition ids are then fixed, both the in-partition windows and the
per-partition summaries read the same rows, and a lost executor recomputes
nothing before that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.partitions import ROWS_PER_PARTITION
from tunestar.session import checkpointed

PID = "_pid"


def _keys(group_cols: list[str], order_cols: list[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).asc_nulls_first() for c in group_cols] + [F.col(c).desc_nulls_last() for c in order_cols]
    return [F.col(c).asc_nulls_first() for c in group_cols + order_cols]


def range_scan(df: DataFrame, group_cols: list[str], order_cols: list[str], descending: bool = False,
               partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on (group, order) and tag rows with their partition.

    By default the number of partitions follows from the number of rows.
    """
    if partitions is None:
        df = checkpointed(df, "unordered")   # counting, finding the ranges and dealing the rows each read it
        partitions = df.count() // ROWS_PER_PARTITION + 1
    ranged = df.repartitionByRange(partitions, *_keys(group_cols, order_cols, descending)).withColumn(PID, F.spark_partition_id())
    return ranged.repartitionById(partitions, F.col(PID))   # a window over the partitions then has one of them in each task


def _together(df: DataFrame) -> DataFrame:
    """``df`` with the rows of each range partition in a task of their own."""
    return df.repartitionById((df.agg(F.max(PID)).first()[0] or 0) + 1, F.col(PID))


def _in_partition(keys: list[Column]):
    return Window.partitionBy(PID).orderBy(*keys)


def _whole_partition(keys: list[Column]):
    return _in_partition(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_previous(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                  descending: bool = False, prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each value column: its value on the previous row of
    the same group in order (null on a group's first row).

    Rows that tie on all group and order keys are taken in any order, so the
    value columns should be among the keys (then ties carry equal values).
    The result keeps the partition id column for :func:`carry_forward`.
    """
    keys = _keys(group_cols, order_cols, descending)
    scanned = range_scan(df, group_cols, order_cols, descending, partitions)
    payload = F.struct(*[F.col(c).alias(c) for c in group_cols + value_cols])
    w = _in_partition(keys)
    local = checkpointed(
        scanned.withColumn("_prev", F.lag(payload).over(w))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_last", F.last(payload).over(_whole_partition(keys)))
    )
    last = local.groupBy(PID).agg(F.first("_last").alias("_last"))
    borders = last.select(PID, F.lag("_last").over(Window.orderBy(PID)).alias("_border"))
    joined = local.join(F.broadcast(borders), PID, "left")
    prev = F.when(F.col("_rn") == 1, F.col("_border")).otherwise(F.col("_prev"))
    same_group = F.lit(True)
    for g in group_cols:
        same_group = same_group & prev[g].eqNullSafe(F.col(g))
    out = joined
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.when(prev.isNotNull() & same_group, prev[v]))
    return out.drop("_prev", "_rn", "_border", "_last")


def carry_forward(df: DataFrame, group_cols: list[str], order_cols: list[str], flag: Column, value: Column,
                  name: str, descending: bool = False) -> DataFrame:
    """Add ``name``: ``value`` at the latest row at or before each row (in
    order, same group) where ``flag`` holds.

    ``df`` must come from :func:`with_previous` with the same keys, and
    ``flag`` must hold on the first row of every group, so a partition that
    starts without a flagged row continues the previous partition's segment.
    """
    return _carried(_together(df), _keys(group_cols, order_cols, descending), flag, value, name)


def latest_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str], flag: Column, value: Column,
                    name: str) -> DataFrame:
    """Add ``name``: ``value`` at the latest row at or before each row (in order, same group) where ``flag`` holds.

    It is null where the group has no such row yet.  Rows that tie on all keys should agree in ``value``.
    """
    found = _carried(range_scan(df, group_cols, order_cols), _keys(group_cols, order_cols, False), flag,
                     F.struct(*group_cols, value.alias("_value")), "_found")
    same_group = F.lit(True)
    for g in group_cols:
        same_group = same_group & F.col("_found")[g].eqNullSafe(F.col(g))
    return found.withColumn(name, F.when(F.col("_found").isNotNull() & same_group, F.col("_found._value"))).drop("_found", PID)


def _carried(scanned: DataFrame, keys: list[Column], flag: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` at the latest flagged row at or before each row, of whichever group."""
    # Rows that tie on the keys share one value, whatever order they arrive in.
    running = _in_partition(keys).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = scanned.withColumn("_flagged", F.when(flag, value))
    local = checkpointed(
        marked.withColumn("_local", F.last("_flagged", ignorenulls=True).over(running))
        .withColumn("_plast", F.last("_flagged", ignorenulls=True).over(_whole_partition(keys)))
    )
    last = local.groupBy(PID).agg(F.first("_plast", ignorenulls=True).alias("_plast"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(PID, F.last("_plast", ignorenulls=True).over(before).alias("_carry"))
    return (
        local.join(F.broadcast(carry), PID, "left")
        .withColumn(name, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_flagged", "_local", "_carry", "_plast")
    )


def with_running_max_before(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
                            name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over earlier rows of the same group
    in order (null on a group's first row).  Keeps the partition id column,
    so :func:`carry_forward` can follow with the same keys.

    Within a partition this is a running window; a group that started in
    earlier partitions adds the largest value it had there, found through a
    table with one row per (partition, group at a partition border).
    """
    keys = _keys(group_cols, order_cols, False)
    scanned = checkpointed(range_scan(df, group_cols, order_cols, False, partitions))
    before = Window.partitionBy(PID, *group_cols).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = scanned.withColumn("_local", F.max(value).over(before))
    first_group = scanned.groupBy(PID).agg(F.min(F.struct(*[F.col(c) for c in group_cols + order_cols])).alias("_f"))
    firsts = first_group.select(F.col(PID).alias("_p"), *[F.col(f"_f.{c}").alias(f"_g_{c}") for c in group_cols])
    per_part = scanned.groupBy(PID, *group_cols).agg(F.max(value).alias("_m"))
    cond = F.col(PID) < F.col("_p")
    for c in group_cols:
        cond = cond & per_part[c].eqNullSafe(F.col(f"_g_{c}"))
    carry = per_part.join(F.broadcast(firsts), cond).groupBy("_p", *[f"_g_{c}" for c in group_cols]).agg(
        F.max("_m").alias("_carry"))
    out = local.alias("l").join(
        F.broadcast(carry).alias("c"),
        [F.col(f"l.{PID}") == F.col("c._p")] + [F.col(f"l.{c}").eqNullSafe(F.col(f"c._g_{c}")) for c in group_cols],
        "left",
    ).select("l.*", F.col("c._carry").alias("_carry"))
    return out.withColumn(name, F.greatest("_local", "_carry")).drop("_local", "_carry")
