"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are found by dynamic itemset counting.  The texts are dealt into
shards that are read in a circle.  Single words are counted from the first shard
on.  As soon as both shorter phrases within a longer one have reached the threshold, the
longer one is counted too, from the next shard on, while others are still on their
way round.  A phrase is done once it has seen every shard; the circle ends when all are.

A phrase reaches the threshold when one shard holds its share of it: of 30 occurrences in
four shards, one shard has at least eight.  So no totals are carried from shard to
shard, only a bitmap of the phrases that got there.  Bits are only ever added, so a phrase
is due exactly if its parts are in the current bitmap and were not in that of one
circle ago.  A clash of hashes makes a phrase due for nothing, which costs a little time.

At the end the few phrases in the bitmap are written out with their exact numbers.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.words import LOWER, codes, encoded, mix, word_hashes
from tunestar.operators.topk import top_k_per_group
from tunestar.session import Scratch, checkpointed

SHARDS = 4
LONGEST = 4              # words in a phrase
GROUP_CHARS = 1_000_000  # characters, and words, that are handled together
LEAST_BITS, MOST_BITS = 20, 29   # the bitmap grows with the texts, up to 64 MB

BREAKS = ".,;:!?\n\v\f\r"        # no phrase runs across one of these
_SPACE_OR_BREAK = re.compile(rf"[ \t{BREAKS}]")
_FEW_WORDS = re.compile(rf"(?:[ \t{BREAKS}]*[^ \t{BREAKS}]+){{0,{LONGEST - 1}}}")

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[ord(c) for c in BREAKS]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[9, 32]] = True
PART_CODES = codes(LONGEST, 5000) | np.uint64(1)


def stretches(text: str, limit: int = GROUP_CHARS) -> Iterator[tuple[str, int]]:
    """The text in parts of about ``limit`` characters, and how many characters of each part count.

    A part ends with the few words that phrases starting before them may run into.
    """
    at = 0
    while len(text) - at > limit:
        gap = _SPACE_OR_BREAK.search(text, at + limit)
        if gap is None:
            break
        yield text[at:_FEW_WORDS.match(text, gap.start()).end()], gap.start() - at
        at = gap.start()
    yield text[at:], len(text) - at


def _groups(batch: pa.RecordBatch) -> Iterator[list[tuple[str, str, int]]]:
    """Parts of the texts (language, text, characters that count) in groups of limited size."""
    group, size = [], 0
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        for part, own in stretches(text or ""):
            if group and size + len(part) > GROUP_CHARS:
                yield group
                group, size = [], 0
            group.append((lang, part, own))
            size += len(part)
    if group:
        yield group


class Words:
    """The words of a group of texts, and the same as numbers with a 0 wherever no phrase runs on."""

    def __init__(self, group: list[tuple[str, str, int]]):
        parts = [encoded(text) for _, text, _ in group]
        begins = np.cumsum([0] + [len(p) + 1 for p in parts])
        own = begins[:-1] + [len(p) if n == len(t) else len(encoded(t[:n])) for p, (_, t, n) in zip(parts, group)]
        self.data = LOWER[np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)]
        self.gap = IS_GAP[self.data]
        self.starts, hashes = word_hashes(np.where(self.gap, np.uint8(32), self.data))
        breaks = np.searchsorted(np.flatnonzero(IS_BREAK[self.data]), self.starts)
        self.at = np.arange(len(hashes)) + np.cumsum(np.diff(breaks, prepend=breaks[:1]) > 0)   # of each word in tokens
        self.tokens = np.zeros(self.at[-1] + 2 if len(hashes) else 1, np.uint64)
        self.tokens[self.at] = hashes
        place = np.append(self.at, len(self.tokens))
        self.firsts = place[np.searchsorted(self.starts, begins)]   # first token of each text, and the end
        self.counted = place[np.searchsorted(self.starts, own)]     # the end of those that count

    def phrases(self, tokens: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at ``tokens``, with single spaces."""
        lengths = np.flatnonzero(np.diff(self.gap.view(np.int8), prepend=1) == 1) - self.starts
        first = np.cumsum(lengths + 1) - lengths - 1
        plain = np.full(int(first[-1] + lengths[-1]) + 1, 32, np.uint8)
        plain[np.flatnonzero(~self.gap) - np.repeat(self.starts - first, lengths)] = self.data[~self.gap]
        word = np.searchsorted(self.at, tokens)
        begins, last = first[word], word + size - 1
        sizes = first[last] + lengths[last] - begins
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        index = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(plain[index]))


def _salt(lang: str) -> int:
    return int(mix(np.array([crc32(lang.encode())], np.uint64) * PART_CODES[0]).view(np.int64)[0])


def _in(bits: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Whether the place of each key is set in a packed bitmap."""
    if bits is None:
        return np.zeros(len(keys), bool)
    places = keys >> np.uint64(64 - (len(bits).bit_length() + 2))
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def due_phrases(tokens: np.ndarray, salts: np.ndarray, now: np.ndarray, old: np.ndarray | None,
                words_due: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words, the first tokens and the keys of the phrases to count.

    These are the phrases whose two shorter parts are in the bitmap ``now`` but were not both counted and in ``old``.  A
    part can be in ``old`` by a clash before it was ever counted; the phrase was not counted then either.
    """
    at = np.flatnonzero(tokens)
    fresh = np.full(len(at), words_due)
    for size in range(1, LONGEST + 1):
        keys = salts[at]
        for j in range(size):
            keys = keys + tokens[at + j] * PART_CODES[j]
        keys = mix(keys)
        yield size, at[fresh], keys[fresh]
        if size == LONGEST:
            return
        reached = np.zeros((2, len(tokens) + 1), bool)
        reached[0, at], reached[1, at] = _in(now, keys), _in(old, keys) & ~fresh
        at = np.flatnonzero(reached[0, :-1] & reached[0, 1:])
        fresh = ~(reached[1, at] & reached[1, at + 1])


def _tokens(texts: DataFrame) -> DataFrame:
    """The texts as numbers: a row for each text, or part of a long one."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch):
                w = Words(group)
                rows = [(lang, _salt(lang), int(np.count_nonzero(w.tokens[a:own])), int(own - a), w.tokens[a:b].tobytes())
                        for (lang, _, _), a, b, own in zip(group, w.firsts, w.firsts[1:], w.counted) if own > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "salt", "words", "own", "tokens"])

    return texts.mapInArrow(convert, "lang string, salt bigint, words bigint, own bigint, tokens binary")


def _count(shard: DataFrame, now: np.ndarray, old: np.ndarray | None, words_due: bool) -> DataFrame:
    """``key`` and ``n`` of the phrases that are due in one shard."""
    shared = shard.sparkSession.sparkContext.broadcast((now, old))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts, own = (batch.column(i).to_numpy() for i in (0, 1))
            column = batch.column(2)
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 8
            everything = np.frombuffer(column.buffers()[2], np.uint64, ends[-1])
            row = 0
            while row < len(salts):
                stop = max(row + 1, int(np.searchsorted(ends, ends[row] + GROUP_CHARS, "right")) - 1)
                sizes = np.diff(ends[row:stop + 1])
                last = ends[row:stop] - ends[row] + own[row:stop]
                found = due_phrases(everything[ends[row]:ends[stop]],
                                    np.repeat(salts[row:stop].view(np.uint64), sizes), *shared.value, words_due)
                keys = [k if (own[row:stop] >= sizes - 1).all() else k[at < np.repeat(last, sizes)[at]] for _, at, k in found]
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])
                row = stop

    return shard.select("salt", "own", "tokens").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _bitmap(keys: DataFrame, size_bits: int, bits: np.ndarray) -> np.ndarray:
    """``bits`` and a bit for the place of each key."""
    place = F.shiftrightunsigned("key", 64 - size_bits) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = bits.copy()
    for row in parts.collect():
        bits[(row["part"] - 1) * 4096:row["part"] * 4096] |= np.frombuffer(bytes(row["bits"]), np.uint8)
    return bits


class _Known:
    """The phrases that a task has met: their numbers, and what is written out of each once."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, np.uint64)   # sorted
        self.counts = np.zeros(0, np.int64)
        self.order = np.zeros(0, np.int64)   # place of each key in the rows
        self.rows: list[tuple | None] = []   # languages, numbers of words and phrases

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add to the numbers of some phrases (sorted, distinct keys); returns the places of those not met before."""
        place = np.searchsorted(self.keys, keys)
        met = np.zeros(len(keys), bool)
        inner = place < len(self.keys)
        met[inner] = self.keys[place[inner]] == keys[inner]
        self.counts[place[met]] += counts[met]
        new = np.flatnonzero(~met)
        self.order = np.insert(self.order, place[new], len(self.keys) + np.arange(len(new)))
        self.counts = np.insert(self.counts, place[new], counts[new])
        self.keys = np.insert(self.keys, place[new], keys[new])
        return new

    def counted(self) -> pa.RecordBatch:
        langs, sizes, phrases = zip(*[row for row in self.rows if row])
        counts = np.zeros(len(self.counts), np.int64)
        counts[self.order] = self.counts
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(langs)), pa.array(np.concatenate(sizes)), pa.concat_arrays(phrases), pa.array(counts)],
            ["lang", "words", "phrase", "n"])


def _written(texts: DataFrame, reached: np.ndarray) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and the exact ``n`` of the phrases that are in the bitmap with all their parts."""
    shared = texts.sparkSession.sparkContext.broadcast(reached)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known()
        for batch in batches:
            for group in _groups(batch):
                w, langs = Words(group), np.array([lang for lang, _, _ in group], object)
                text = np.repeat(np.arange(len(group)), np.diff(w.firsts))
                salts = np.array([_salt(lang) for lang in langs]).view(np.uint64)[text]
                for size, at, keys in due_phrases(w.tokens, salts, shared.value, None, True):
                    chosen = np.flatnonzero(_in(shared.value, keys) & (at < w.counted[text[at]]))
                    keys, index, counts = np.unique(keys[chosen], return_index=True, return_counts=True)
                    new = known.add(keys, counts)
                    at = at[chosen[index[new]]]
                    known.rows.append((langs[text[at]], np.full(len(at), size, np.int32), w.phrases(at, size)) if len(at) else None)
                if len(known.keys) > GROUP_CHARS:
                    yield known.counted()
                    known = _Known()
        if len(known.keys):
            yield known.counted()

    return texts.mapInArrow(write, "lang string, words int, phrase string, n bigint").groupBy("lang", "words", "phrase").agg(
        F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = 30, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases that occur at least ``least`` times in a language, and of all words.

    The first table has ``lang``, ``words``, ``phrase`` and ``n``, the second ``lang`` and ``n``.  A-Z count as a-z; phrases have
    up to four words and don't run across punctuation or line ends.  A null ``lang`` counts as ``und``, a null text as empty.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    share = -(-least // shards)
    with Scratch(docs.sparkSession, "phrases") as scratch:
        dealt = scratch.keep(_tokens(texts).withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")), "shard")
        sizes = checkpointed(dealt.groupBy("lang").agg(F.sum("words").alias("n")), "sizes")
        total = sizes.agg(F.sum("n")).first()[0] or 0
        size_bits = min(max(total.bit_length() - 3, LEAST_BITS), MOST_BITS)
        bitmaps = deque([np.zeros(1 << size_bits - 3, np.uint8)], shards + 1)   # now, and back to one circle ago
        step = 0
        while step < shards or not np.array_equal(bitmaps[-1], bitmaps[0]):
            counts = _count(dealt.where(F.col("shard") == step % shards), bitmaps[-1], bitmaps[0] if step >= shards else None,
                            step < shards)
            bitmaps.append(_bitmap(counts.where(F.col("n") >= share).select("key"), size_bits, bitmaps[-1]))
            step += 1
        return checkpointed(_written(texts, bitmaps[-1]).where(F.col("n") >= least), "phrases"), sizes


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000) -> DataFrame:
    """The strongest collocations of every language in ``docs`` (``lang``, ``text``).

    A candidate is a phrase of two to four words with ``a`` >= ``least`` occurrences.  Cut in two, its parts occur
    ``l`` and ``r`` times, and ``score`` is ``2,000,000 a / (l + r)``, rounded down, at the cut where that is lowest
    (ties: the first).  A candidate goes if a longer phrase that contains it occurs at least 80% as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``: each
    language's first ``top`` by score, then ``a``, then phrase.  Extra columns are ignored; no text, no rows.
    """
    frequent, sizes = phrase_counts(docs, least)
    found = frequent.where("words > 1").withColumn("parts", F.split("phrase", " "))
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "parts",
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), " ").alias("right"))
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = found.where("words > 2").select(
        "lang", F.col("n").alias("longer"), "parts", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "longer", "parts", "size", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("size") + 1)).alias("at")).select(
        "lang", "longer", F.array_join(F.slice("parts", F.col("at"), F.col("size")), " ").alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80"))
    ranked = top_k_per_group(alone.select("lang", "phrase", "a", "best.*"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
