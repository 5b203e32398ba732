"""Find benchmark passages in documents, also slightly edited ones.

Benchmark items are cut into overlapping probes, so that every stretch of 160
characters lies whole in one.  By the q-gram lemma, a copy of a stretch with at most
``k`` edits keeps all but ``k * q`` of its q-grams, and their offsets differ by at most
``k``.  So common q-grams are counted in overlapping bands of diagonals, and only
regions that reach the bound are aligned with the stretches of the probe.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.near_duplicates import row_key
from tunestar.llm.words import GOLDEN, codes, encoded, grouped
from tunestar.session import checkpointed

Q = 10
STRETCH = 160
STRIDE = 80               # a probe holds the stretches that start within one stride
MIN_PROBE = 16            # shorter items are everyday phrases and prove no leak
EXACT_BELOW = 40          # characters under which an item must occur unchanged
EDITS_PER_CHAR = 1 / 16
TABLE_BITS = 22
BLOCK_CHARS = 4_000_000   # benchmark characters compared in one pass over the documents

#: A-Z as a-z, and every other ASCII character that is neither letter nor digit as a blank.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32
PLAIN[65:91] += 32

BYTE_CODES = codes(256, 5000)
BASE = int(GOLDEN)
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _kept(plain: np.ndarray) -> np.ndarray:
    """Marks everything but blanks that follow a blank."""
    blank = plain == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    return keep


def simplified(data: np.ndarray) -> np.ndarray:
    """Lower-case bytes with every run of punctuation and blanks as one blank."""
    plain = PLAIN[data]
    return plain[_kept(plain)]


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(count - 1, base, np.uint64))))


def _weighted(values: np.ndarray, base: int) -> np.ndarray:
    """Each value times the base to the power of its place."""
    return values * _powers(base, 1 << max(17, len(values).bit_length()))[:len(values)]


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from every position, from differences of one running sum."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_weighted(BYTE_CODES[data], BASE), out=sums[1:])
    return _weighted(sums[Q:] - sums[:-Q], BASE_INVERSE)


def _closest(patterns: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits between any row of ``patterns`` and any part of ``region``, and where the part ends; None above ``budget``."""
    columns = np.arange(len(region) + 1, dtype=np.int32)
    rows = np.zeros((len(patterns), len(columns)), np.int32)
    for i in range(patterns.shape[1]):
        step = np.full_like(rows, i + 1)
        np.minimum(rows[:, :-1] + (region != patterns[:, i, None]), rows[:, 1:] + 1, out=step[:, 1:])
        rows = np.minimum.accumulate(step - columns, axis=1) + columns
        if i % 8 == 7:   # edits never decrease with more characters
            open_ = rows.min(axis=1) <= budget
            if not open_.any():
                return None
            patterns, rows = patterns[open_], rows[open_]
    best = int(rows.min())
    return (best, int(rows.argmin()) % len(columns)) if best <= budget else None


class Probes:
    """The q-gram index of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.texts = [], []
        for item, text in items:
            data = simplified(np.frombuffer(encoded(text), np.uint8))
            last = max(0, len(data) - STRETCH)
            for at in sorted({*range(0, last, STRIDE), last}):
                if len(data) >= MIN_PROBE:
                    self.items.append(item)
                    self.texts.append(data[at:min(at + STRIDE - 1, last) + STRETCH])
        grams = [qgrams(t) for t in self.texts]
        self.sizes = np.array([min(len(t), STRETCH) for t in self.texts], np.int64)
        self.edits = np.where(self.sizes < EXACT_BELOW, 0, self.sizes * EDITS_PER_CHAR).astype(np.int64)
        self.needed = np.maximum(1, self.sizes - Q + 1 - self.edits * Q)
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every)
        self.grams = every[order]
        self.probe = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])[order]
        self.offset = np.concatenate([*(np.arange(len(g), dtype=np.int32) for g in grams), np.zeros(0, np.int32)])[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self._place(self.grams)] = True

    @staticmethod
    def _place(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def regions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe and first diagonal of every band in which enough q-grams agree."""
        grams = qgrams(data)
        at = np.flatnonzero(self.table[self._place(grams)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        count = high - low
        entry = np.repeat(low, count) + np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        probe = self.probe[entry]
        diagonal = np.repeat(at, count) - self.offset[entry]
        width = np.maximum(1, self.edits[probe])
        band = diagonal // width
        # Each band spans two widths, so hits whose diagonals differ by one width at most share a band.
        keys = np.concatenate([np.stack([probe, band]), np.stack([probe, band - 1])], axis=1)
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0).any(axis=0)))) if keys.shape[1] else order
        hits = np.diff(np.concatenate((new, [keys.shape[1]]))) if len(new) else new
        probe, band = keys[:, new]
        enough = hits >= self.needed[probe] if len(new) else np.zeros(0, bool)
        return probe[enough], band[enough] * np.maximum(1, self.edits[probe[enough]])

    def copy(self, data: np.ndarray, probe: int, diagonal: int) -> tuple[int, int] | None:
        """Edits and end of a copy, in the band of ``data``, of the probe's first stretch, or else of its closest one."""
        text, size, budget = self.texts[probe], int(self.sizes[probe]), int(self.edits[probe])
        width = max(1, budget)
        begin = max(0, diagonal - width)
        region = data[begin:max(0, diagonal + 3 * width + len(text))]
        exact = region.tobytes().find(text[:size].tobytes())
        if exact >= 0:
            return 0, begin + exact + size
        stretches = np.lib.stride_tricks.sliding_window_view(text, size)
        found = _closest(stretches[:1], region, budget)
        if found is None and len(stretches) > 1:
            found = _closest(stretches[1:], region, budget)
        return found and (found[0], begin + found[1])


def _matches(probes: Probes, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
    """Text number, benchmark item, edits and end position (in characters) of every confirmed region."""
    parts = [encoded(t) for t in texts]
    whole = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    data = simplified(whole)
    regions = list(zip(*probes.regions(data)))
    if not regions:
        return
    source = np.flatnonzero(_kept(PLAIN[whole]))
    ends = np.cumsum([len(p) + 1 for p in parts])
    for probe, diagonal in regions:
        found = probes.copy(data, probe, int(diagonal))
        if found is not None:
            edits, stop = found
            byte = int(source[min(stop, len(source)) - 1])
            text = int(np.searchsorted(ends, byte, "right"))
            inside = parts[text][:byte + 1 - (int(ends[text - 1]) if text else 0)]
            yield text, probes.items[probe], edits, len(inside.decode("utf-8", "ignore"))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def _combined(frames: Iterable[DataFrame]) -> DataFrame | None:
    total = None
    for frame in frames:
        total = frame if total is None else total.unionByName(frame)
    return total


def _leaks_of_block(docs: DataFrame, block: list[tuple[int, str]], keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probes = Probes(shared.value)
        for frame in frames:
            at = 0
            for texts in grouped(frame["text"], 100_000):
                found = pd.DataFrame(_matches(probes, texts), columns=["row", "item_id", "edits", "end_char"])
                rows = frame.iloc[at:at + len(texts)][keep].reset_index(drop=True)
                yield rows.iloc[found["row"]].reset_index(drop=True).assign(
                    **{c: found[c] for c in ("item_id", "edits", "end_char")})
                at += len(texts)

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInPandas(search, f"{kinds}, item_id bigint, edits int, end_char bigint")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Benchmark items that occur in documents.

    ``docs`` has ``key`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  An item occurs in a document if a stretch of 160 characters of
    it (the whole item, if shorter) is there with at most one edit per 16
    characters (none in an item under 40); case, punctuation and spacing do not count.  Items under 16
    characters and null texts are never found.  ``item_id`` is an integer.  Returns ``key``, ``item_id``,
    ``n_probes`` (copies found), ``edits`` (of the best one) and ``end_char``
    (where the first one ends), one row per pair.
    """
    texts = docs.select(F.col(key), F.col("text").cast("string").alias("text"))
    found = _combined(_leaks_of_block(texts, block, [key]) for block in _blocks(benchmark))
    if found is None:
        found = texts.where("false").select(key, F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("edits"),
                                            F.lit(0).cast("bigint").alias("end_char"))
    return found.groupBy(key, "item_id").agg(F.count(F.lit(1)).alias("n_probes"), F.min("edits").alias("edits"),
                                             F.min("end_char").alias("end_char"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs."""
    keyed = docs.withColumn("_row_key", row_key())
    leaks = checkpointed(find_leaks(keyed, benchmark, "_row_key").select("_row_key").distinct(), "leaks")
    return keyed.join(leaks, "_row_key", "left_anti").select(*docs.columns)


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    return checkpointed(find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet")), "leaks")
