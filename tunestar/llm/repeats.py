"""Passages that repeat across documents, by content-defined chunking.

A gear hash rolls over every text, and a chunk ends where the hash is smallest
within 24 bytes on both sides.  Chunk borders so depend only on the nearby text, and an
insertion shifts none but those beside it.  Chunks that occur in more
than one document are found by their digests and joined to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tunestar.llm.near_duplicates import row_key
from tunestar.llm.words import IS_BLANK, codes, encoded, grouped, mix
from tunestar.session import checkpointed

REACH = 24        # bytes on either side in which a border's hash is the smallest
MIN_WORDS = 15    # whole repeated chunks of a passage; a repeated passage of 50 words has more

GEAR = (codes(256, 7000) >> np.uint64(32)).astype(np.uint32)
WEIGHTS = codes(1 << 12, 8000) | np.uint64(1)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash (shift by one, add the byte's code) over the last 16 bytes at every position."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    return hashes


def borders(data: np.ndarray) -> np.ndarray:
    """Positions whose hash is smaller than all others within REACH bytes (the first of equals)."""
    if len(data) < 2 * REACH + 1:
        return np.zeros(0, np.int64)
    hashes = gear_hashes(data)
    low, width = hashes, 1
    while width * 2 <= REACH:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:len(low) - (REACH - width)], low[REACH - width:])   # smallest of REACH hashes from here
    middle = hashes[REACH:-REACH]
    return np.flatnonzero((middle < low[:len(middle)]) & (middle <= low[REACH + 1:])) + REACH


def chunk_table(docs: DataFrame) -> DataFrame:
    """``row_key`` (of id and text), ``start``, ``size`` (bytes), ``words`` and ``digest`` of every whole chunk."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for texts in grouped(frame["text"], 200_000):
                parts = [encoded(t) for t in texts]
                data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
                ends = np.cumsum([len(p) + 1 for p in parts])
                edge = np.unique(np.concatenate(([0], borders(data), ends)))
                start, size = edge[:-1], np.diff(edge)
                place = np.arange(len(data)) - np.repeat(start, size)
                codes_ = GEAR[data].astype(np.uint64) * WEIGHTS[place & 4095] + place.astype(np.uint64) // np.uint64(4096)
                digest = mix(np.add.reduceat(mix(codes_), start) + size.astype(np.uint64))
                blank = IS_BLANK[data]
                begins = ~blank & np.concatenate(([True], blank[:-1]))
                text = np.searchsorted(ends, start, "right")
                keys = frame["row_key"].to_numpy()[at:at + len(texts)]
                yield pd.DataFrame({"row_key": keys[text], "start": start - (ends - np.diff(ends, prepend=0))[text],
                                    "size": size, "words": np.add.reduceat(begins, start, dtype=np.int64),
                                    "digest": digest.view(np.int64)})
                at += len(texts)

    keyed = docs.where("text is not null").select(row_key().alias("row_key"), F.col("text").cast("string").alias("text"))
    return keyed.mapInPandas(cut, "row_key bigint, start int, size int, words int, digest bigint")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that more than one document has.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document with such a
    passage: ``row_key``, ``doc_id``, ``n_words`` and ``passages`` (``start``, ``end`` in
    UTF-8 bytes, ``words``, and ``first``: whether this document has the smallest key of
    all that have it).  Runs of whole shared chunks with at least ``min_words`` words count, so up to a
    chunk at each end of the common text is missing.  A run is split into passages where
    ``first`` changes, so each chunk is first in one document.  Repeats inside one
    document do not count, and equal rows count as one document.
    """
    chunks = chunk_table(docs)
    shared = chunks.groupBy("digest").agg(F.min("row_key").alias("owner"), F.max("row_key").alias("other")).where(
        "owner <> other").select("digest", "owner")
    found = chunks.join(shared, "digest").select("row_key", F.struct(
        "start", "size", "words", (F.col("row_key") == F.col("owner")).alias("first")).alias("chunk"))
    lists = found.groupBy("row_key").agg(F.sort_array(F.collect_set("chunk")).alias("chunks"))

    def passage(start, end, words, first):
        return F.struct(start.alias("start"), end.alias("end"), words.alias("words"), first.alias("first"))

    def with_last(items, item):
        return F.concat(F.slice(items, 1, F.size(items) - 1), F.array(item))

    def grow(runs, c):
        end = c["start"] + c["size"]
        fresh = passage(c["start"], end, c["words"], c["first"])
        run = F.element_at(runs, -1)
        last = F.element_at(run["parts"], -1)
        parts = F.when(last["first"] == c["first"], with_last(
            run["parts"], passage(last["start"], end, last["words"] + c["words"], c["first"]))).otherwise(
            F.concat(run["parts"], F.array(fresh)))
        longer = F.struct(end.alias("end"), (run["words"] + c["words"]).alias("words"), parts.alias("parts"))
        alone = F.struct(end.alias("end"), c["words"].alias("words"), F.array(fresh).alias("parts"))
        touches = (F.size(runs) > 0) & (F.get(runs, F.size(runs) - 1)["end"] == c["start"])
        return F.when(touches, with_last(runs, longer)).otherwise(F.concat(runs, F.array(alone)))

    empty = F.array().cast("array<struct<end:int,words:int,parts:array<struct<start:int,end:int,words:int,first:boolean>>>>")
    runs = F.filter(F.aggregate("chunks", empty, grow), lambda run: run["words"] >= min_words)
    passages = F.flatten(F.transform(runs, lambda run: run["parts"]))
    rows = lists.select("row_key", passages.alias("passages")).where(F.size("passages") > 0)
    ids = docs.where("text is not null").select(row_key().alias("row_key"), "doc_id").distinct()
    return ids.join(rows, "row_key").select("row_key", "doc_id", F.aggregate(
        "passages", F.lit(0), lambda n, p: n + p["words"]).alias("n_words"), "passages")


def _word_edge(data: bytes, at: int, step: int) -> int:
    """The nearest edge of a word from ``at`` on, in the direction of ``step``; of a character if no blank is near."""
    near = range(at, at + step * (REACH + 1), step)
    for i in near:
        if i <= 0 or i >= len(data) or IS_BLANK[data[i]] or IS_BLANK[data[i - 1]]:
            return i
    return next(i for i in near if data[i] & 0xC0 != 0x80)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``, except where it is the first.

    A word that a passage holds only in part stays.
    """

    @F.pandas_udf(StringType())
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        result = []
        for text, found in zip(texts, passages):
            data, kept, at = encoded(text), [], 0
            for p in found if found is not None else []:
                start, end = _word_edge(data, p["start"], 1), _word_edge(data, p["end"], -1)
                if not p["first"] and start < end:
                    kept.append(data[at:start])
                    at = end
            result.append(None if text is None else b"".join([*kept, data[at:]]).decode("utf-8", "ignore"))
        return pd.Series(result, dtype=object)

    names = docs.columns
    found = checkpointed(repeated_passages(docs, min_words).select(F.col("row_key").alias("_key"), F.col("passages").alias("_cut")).distinct(), "repeats")
    joined = docs.withColumn("_row", row_key()).join(found, F.col("_row") == F.col("_key"), "left")
    return joined.withColumn("text", cut(F.col("text").cast("string"), "_cut")).select(*names)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that other documents have, and where these are."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key")
