"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output over its
share of the input.  Every document is repeated a Poisson number of times with
that mean.  The number comes from inverting the distribution at a hash of the
document, so runs with one seed agree, and no source is ever counted out
in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.near_duplicates import row_key
from tunestar.session import checkpointed

EXPONENT = 0.7


def poisson_cdf(rate: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... until the rest cannot be drawn any more."""
    top = int(rate + 12 * np.sqrt(rate) + 30)
    steps = np.log(rate) - np.log(np.arange(1, top + 1)) if rate > 0 else np.full(top, -np.inf)
    return np.minimum(1.0, np.cumsum(np.exp(-rate + np.concatenate(([0.0], np.cumsum(steps))))))


def source_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = EXPONENT) -> DataFrame:
    """``_source``, ``rate`` and ``cdf`` for every source of ``docs``.

    ``weights`` (``source``, ``weight``) are target shares of the output's
    characters; a source without one, or with a null or negative one, is left
    out.  Without ``weights`` a source's share is its share of the input
    raised to ``exponent``, which favours small sources.  The output has about
    as many characters as the input.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("_source")).agg(
        F.sum(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))) + 1).cast("double").alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(exponent)))
    else:
        target = weights.groupBy(F.col("source").cast("string").alias("_w")).agg(
            F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias("weight"))
        weighed = sizes.join(target, F.col("_source").eqNullSafe(F.col("_w")), "left").drop("_w")
    weighed = checkpointed(weighed.fillna(0.0, ["weight"]), "weights")
    total = weighed.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = (total["chars"] or 0.0) / total["weight"] if total["weight"] else 0.0

    def add_cdf(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cdf=[poisson_cdf(r) for r in frame["rate"]])

    return weighed.select("_source", (F.col("weight") * scale / F.col("chars")).alias("rate")).mapInPandas(
        add_cdf, "_source string, rate double, cdf array<double>")


def _uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = EXPONENT,
                seed: int = 17) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in random order.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are
    returned, with ``copy`` (from 1) in place of any column of that name.
    Documents without a source form a source of their own.  Repeated rows are
    drawn alike.  The order is a random permutation of the whole output:
    rows go to partitions and are sorted there by a hash of document, copy
    and ``seed``, so one partition holds a random part of every source.  Id and text
    together tell documents apart, so those without an id are drawn one by one too.
    """
    names = [c for c in docs.columns if c != "copy"]
    rates = checkpointed(source_rates(docs, weights, exponent), "rates")
    place = _uniform(F.col("_key"), F.lit(seed))
    rows = docs.select(F.struct(*names).alias("_doc"), row_key().alias("_key"), F.col("source").cast("string").alias("_of"))
    drawn = rows.join(rates, F.col("_of").eqNullSafe(F.col("_source"))).withColumn(
        "_n", F.size(F.filter("cdf", lambda c: c <= place)))
    copies = drawn.where("_n > 0").select("_doc", "_key", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy"))
    order = copies.withColumn("_order", F.xxhash64("_key", "copy", F.lit(seed + 1)))
    return order.repartition("_order").sortWithinPartitions("_order").select("_doc.*", "copy")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
