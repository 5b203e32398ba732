"""Top-k selections that never sort a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a partial top-k per task)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a rank column.

    Spark keeps the first ``k`` rows of each group in every task before it
    shuffles, so the final ranking sees at most ``k`` rows per group and task.  ``order`` must
    be a total order (end it with a unique key) so ranks are unique.
    """
    ranks = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(ranks)).where(F.col(rank_name) <= k)
