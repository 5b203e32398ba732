"""Approximate aggregates and sampling with bounded error, all distributed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_cols: list[str], value: str, rsd: float = 0.01,
                    name: str = "estimate") -> DataFrame:
    """HyperLogLog distinct counts per group with relative standard error ``rsd``.

    The sketch of a group grows with its number of values up to a fixed size, so many small groups take little memory.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    sketch = F.hll_sketch_agg(value, size)
    return df.groupBy(*group_cols).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def heavy_hitters(df: DataFrame, key: str, share: float, name: str = "estimate") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counting is a grouped aggregation combined map-side, so a hot key costs
    one partial row per task; the totals are exact, which is within any
    error allowance.  Only the total row count reaches the driver.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    threshold = share * total
    return counts.where(F.col("_n") >= F.lit(threshold)).select(key, F.col("_n").cast("double").alias(name))


def quantiles(df: DataFrame, value: str, levels: list[float], accuracy: int = 10_000) -> DataFrame:
    """(q, value) for each level from Spark's mergeable quantile summaries;
    the rank error is at most about 1/accuracy of the row count."""
    row = df.agg(F.percentile_approx(value, levels, accuracy).alias("qs")).first()
    values = row["qs"] or [None] * len(levels)
    spark = df.sparkSession
    return spark.createDataFrame([(float(q), None if v is None else float(v)) for q, v in zip(levels, values)],
                                 "q double, seconds double")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet table independently with probability ``fraction``.

    The choice depends on the row's file name, its place in the file and ``seed``, not on how
    the files are split into tasks.
    """
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return df.where(F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53)) < fraction)
