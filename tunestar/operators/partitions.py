"""Shuffles whose tasks keep their size: the number of partitions follows the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 200_000   # bounds the memory of a task, however many rows there are


def partitions_for(rows: int) -> int:
    return rows // ROWS_PER_PARTITION + 1


def spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Deal the rows of ``df`` out by their values, equal ones to the same task, so that grouping by all columns needs no other shuffle.

    ``rows`` is their number, if known.  Fractional columns don't decide, as 0.0 and -0.0 are equal.
    """
    keys = [name for name, kind in df.dtypes if kind not in ("double", "float")]
    return df.repartition(partitions_for(df.count() if rows is None else rows), *keys)


def distinct_rows(df: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of the distinct rows of ``df``.

    Rows that agree in these are told apart by a hash of the others, so that no long texts such as
    user agents are shuffled.  The hash skips nulls, so it also covers which columns are null.
    """
    others = [F.col(c) for c in df.columns if c not in kept]
    rest = F.xxhash64(F.lit(0), *others, *[c.isNull() for c in others])
    return spread(df.select(*kept, rest.alias("_rest")), df.count()).distinct().drop("_rest")
