"""Join helpers: a byte check before a broadcast, and joins that split hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.partitions import partitions_for
from tunestar.session import checkpointed

#: Bytes of a join side that may be copied to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20
#: Bits of the filter that removes rows without a partner before a join; at most 1/64 as many rows are broadcast.
FILTER_BITS = 1 << 26


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes`` (measured, not estimated)."""
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    return (df.agg(F.sum(width)).first()[0] or 0) <= max_bytes


def matching(rows: DataFrame, keys: DataFrame, key: str, wanted: bool = True) -> DataFrame:
    """``rows`` whose ``key`` is in ``keys`` (a column of that name), or with ``wanted=False`` those whose key is not.

    The keys are broadcast when their measured size allows; then the rows are not shuffled.
    """
    small = F.broadcast(keys) if fits_broadcast(keys) else keys
    return rows.join(small, key, "left_semi" if wanted else "left_anti")


def hot_keys(df: DataFrame, key: str, share: float, total: int | None = None) -> list:
    """Values of ``key`` held by at least ``share`` of the rows of ``df``.

    Counting is combined map-side; at most ``1 / share`` values qualify, so
    the list brought to the driver is bounded by the parameter, not the data.
    ``total`` is the number of rows, if known.
    """
    total = df.count() if total is None else total
    if total == 0:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[key] for r in counts.where(F.col("_n") >= share * total).select(key).collect()]


def with_possible_partner(rows: DataFrame, key: str, partners: DataFrame, partner_key: str, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` without most of those whose ``key`` is null or no ``partner_key`` of ``partners``.

    A Bloom filter with one hash function: every partner's key sets one of ``bits`` bits, kept in words of 64, and a
    row stays if its key's bit is set.  No row with a partner is lost, and the rows needn't be shuffled.  The filter's
    size doesn't depend on the data; with many more partners than bits it removes little.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    words = checkpointed(
        partners.where(F.col(partner_key).isNotNull()).select(place(partner_key).alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_place % 64 as int))")).alias("_bits")), "key-filter")
    return (
        rows.where(F.col(key).isNotNull()).withColumn("_place", place(key))
        .join(F.broadcast(words), (F.shiftright("_place", 6) == F.col("_word"))
              & (F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1), "left_semi")
        .drop("_place"))


def skew_split_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, share: float = 0.01,
                    salts: int = 32, hot: list | None = None) -> DataFrame:
    """Inner equi-join ``big.big_key = small.small_key`` that splits hot keys.

    Rows of ``big`` whose key holds at least ``share`` of all rows get a
    salt in ``[0, salts)``; the matching ``small`` rows are repeated
    once per salt, so one hot key is joined by ``salts`` tasks.  The salt is a hash of
    the row, so a repeated task deals its rows alike.  All other
    keys join as usual.  The number of tasks follows the rows of ``big``.  The result has the columns of both sides.  ``hot``
    gives the hot keys where they are known already.
    """
    total = big.count()
    hot = hot_keys(big, big_key, share, total) if hot is None else hot
    parts = partitions_for(total)
    if not hot:
        return big.repartition(parts, big_key).join(small, big[big_key] == small[small_key], "inner")
    is_hot_big = F.col(big_key).isin(hot)
    is_hot_small = F.col(small_key).isin(hot)
    cold = big.where(~is_hot_big).repartition(parts, big_key).join(small.where(~is_hot_small), big[big_key] == small[small_key], "inner")
    salted_big = big.where(is_hot_big).withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)).cast("int"))
    salted_small = small.where(is_hot_small).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    hot_rows = salted_big.join(
        salted_small, (salted_big[big_key] == salted_small[small_key]) & (salted_big["_salt"] == salted_small["_salt"]),
        "inner",
    ).drop(salted_big["_salt"]).drop(salted_small["_salt"])
    return cold.unionByName(hot_rows)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Inner join of ``rows`` to a table with one row per ``key``, splitting hot keys.

    ``per_key`` has a column ``key_rows``, the key's number of rows, so no further
    pass over ``rows`` is needed to find the hot ones.  Store ``per_key``
    before, as it is read several times.  At most ``1 / share`` keys reach the driver.
    """
    total = per_key.agg(F.sum("key_rows")).first()[0] or 0
    hot = [r[key] for r in per_key.where(F.col("key_rows") >= share * total).select(key).collect()]
    small = per_key.drop("key_rows").withColumnRenamed(key, "_key")
    return skew_split_join(rows, small, key, "_key", hot=hot).drop("_key")
