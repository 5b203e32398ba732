"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every document becomes its set of word shingles.  A table of bucket counts over
the whole corpus, which grows with it, tells rare shingles from frequent ones, and
every set is ordered by it, rarest shingles first.  Two sets that are similar
enough share a shingle within a short prefix of that order:

* if it is a rare one, indexing the prefix's rare shingles one by one finds
  the pair;
* if not, all their common shingles are frequent.  Their prefixes are then
  extended by ``g`` shingles, so they share at least ``g + 1`` of them, of
  which two fall into the same of ``g`` hash groups.  Indexing the pairs of
  frequent shingles within each group finds the pair of sets, while documents
  that merely share a popular passage are not compared at all.

Sets that share an index key are compared in three steps, and each step leaves
out what is already in one component.  First every set is compared with one
earlier set, the most similar of those that come first under one of its keys; this
joins most groups of copies with one comparison per copy.  Then it is compared
with two of many random partners, which joins large and loose groups.  Last, all
pairs that share a key and are still apart are compared.  A bit sketch gives a
strict upper bound of the similarity and removes most pairs inside the joins;
the rest are checked on the whole sets, which are hashed anew from the texts
rather than stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tunestar.llm.words import codes, grouped, mix, shingle_sets
from tunestar.operators.components import connected_components
from tunestar.session import Scratch, checkpointed

LEAST_BUCKET_BITS, MOST_BUCKET_BITS = 18, 26   # the table of bucket counts has a place for about 60 bytes of text
SLICE_BITS = 18                                # places of the table that are added up together
FREQUENT_ABOVE_MEAN = 50   # a bucket with this many more sets than usual holds a frequent shingle
BITMAP_PLACES = 1 << 23    # size of the bitmap that preselects sets
NODE_CODE = codes(1, 3000)[0] | np.uint64(1)
SKETCH_WORDS = 16          # 64-bit words of a set's sketch

SET_SCHEMA = ("doc_id bigint, row_key bigint, n_shingles bigint, node bigint, sketch array<bigint>, wide binary, "
              "slice int, counts binary")


def _wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles in each of at least eight times as many places, packed to bits.

    Two sketches differ in at most as many places as the sets, and in few less when the sets are similar.
    """
    places = 1 << max(10, len(shingles).bit_length() + 3)
    counts = np.bincount((shingles >> np.uint64(8)).astype(np.int64) % places, minlength=places)
    return np.packbits(counts.astype(np.uint8) & 1)


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch with ``size`` bytes that the same set has."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def row_key() -> Column:
    """A 64-bit key of a row's id and text; only equal rows share it."""
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def _bucket(shingles: np.ndarray, places: int) -> np.ndarray:
    """The place of each shingle in a table with ``places`` (a power of two) entries."""
    return (shingles >> np.uint64(65 - places.bit_length())).astype(np.int64)


def _bucket_bits(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return min(max(size.bit_length() - 6, LEAST_BUCKET_BITS), MOST_BUCKET_BITS)


def _node(shingles: np.ndarray) -> int:
    """A 64-bit id of a set's content."""
    return int(mix(mix(shingles * NODE_CODE).sum(keepdims=True)).view(np.int64)[0])


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       row_key().alias("row_key"))


def shingle_table(docs: DataFrame, width: int, bucket_bits: int) -> DataFrame:
    """One row per document: the size, the content id and the sketches of its shingle set.

    Further rows, with ``slice``, hold how many sets of a task have a shingle in each hash bucket (255: that many or more).
    """

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << bucket_bits, np.uint32)
        for frame in frames:
            at = 0
            for texts in grouped(frame["text"]):
                sets = shingle_sets(texts, width)
                np.add.at(total, _bucket(np.concatenate(sets), len(total)), np.uint32(1))
                rows = frame.iloc[at:at + len(texts)]
                wide = [_wide_sketch(s) for s in sets]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].astype("Int64").array, "row_key": rows["row_key"].array,
                    "n_shingles": [len(s) for s in sets], "node": [_node(s) for s in sets],
                    "sketch": [_folded(w, 8 * SKETCH_WORDS).view(np.int64) for w in wide],
                    "wide": [w.tobytes() for w in wide], "slice": pd.array([None] * len(sets), "Int32"), "counts": None})
                at += len(texts)
        if total.any():
            for i, part in enumerate(total.reshape(-1, 1 << SLICE_BITS)):
                empty = pd.array([None], "Int64")
                yield pd.DataFrame({
                    "doc_id": empty, "row_key": empty, "n_shingles": empty, "node": empty, "sketch": None, "wide": None,
                    "slice": pd.array([i], "Int32"), "counts": [compress(np.minimum(part, 255).astype(np.uint8).tobytes(), 1)]})

    return _keyed_texts(docs).mapInPandas(build, SET_SCHEMA)


def _level(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale from 0 to 255 whose steps grow with the count."""
    return np.minimum(12 * np.log2(1.0 + counts), 255).astype(np.uint8)


def bucket_levels(table: DataFrame, bucket_bits: int) -> tuple[np.ndarray, int]:
    """How common the shingles in each hash bucket are, and the level from which they are frequent.

    The arrays of all tasks are added slice by slice.  The result has at most 64 MB.
    """
    slices = table.where("slice is not null").select("slice", "counts").rdd
    slices = (
        slices.coalesce(max(1, slices.getNumPartitions() // 4))   # adds up several tasks' arrays before they are sent
        .map(lambda row: (row["slice"], np.frombuffer(decompress(bytes(row["counts"])), np.uint8).astype(np.uint32)))
        .reduceByKey(np.add, 1 << max(bucket_bits - SLICE_BITS, 0))
        .mapValues(lambda counts: (int(counts.sum()), _level(counts).tobytes())))
    levels, total = np.zeros(1 << bucket_bits, np.uint8), 0
    for i, (size, part) in slices.collect():
        levels[i << SLICE_BITS:(i + 1) << SLICE_BITS] = np.frombuffer(part, np.uint8)
        total += size
    mean = total / len(levels)
    return levels, int(_level(np.array(mean + 8 * mean ** 0.5 + FREQUENT_ABOVE_MEAN))) + 1


def index_keys(shingles: np.ndarray, levels: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """The keys under which a set is indexed; similar sets share at least one."""
    n = len(shingles)
    level = levels[_bucket(shingles, len(levels))]
    order = np.argsort(level, kind="stable")
    shingles, hot = shingles[order], level[order] >= frequent
    cold = shingles[~hot]
    prefix = n - -(-percent * n // 100) + 1
    keys = [cold[:prefix]]
    if prefix > len(cold):
        hot = shingles[hot]
        sizes = (-(-percent * n // 100), n * 100 // percent)
        for band in range(int(sizes[0]).bit_length(), int(sizes[1]).bit_length() + 1):
            groups = max(1, (1 << band) // 32)
            part = hot[:prefix + groups - len(cold)]
            group = (mix(part) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            part, ends = part[order], np.cumsum(np.bincount(group, minlength=groups))
            for members in np.split(part, ends[:-1]):
                i, j = np.triu_indices(len(members), 1)
                keys.append(mix(members[i] + mix(members[j] + np.uint64(band))))
    return np.unique(np.concatenate(keys)).view(np.int64)


def index_table(docs: DataFrame, width: int, levels: np.ndarray, frequent: int, percent: int) -> DataFrame:
    """(``key``, ``node``) for every index key of every set."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in grouped(frame["text"].drop_duplicates()):
                sets = [s for s in shingle_sets(texts, width) if len(s)]
                keys = [index_keys(s, shared.value, frequent, percent) for s in sets]
                if keys:
                    yield pd.DataFrame({"key": np.concatenate(keys),
                                        "node": np.repeat([_node(s) for s in sets], [len(k) for k in keys])})

    return _keyed_texts(docs).select("text").mapInPandas(index, "key bigint, node bigint")


def shared_keys(index: DataFrame) -> DataFrame:
    """The rows of the index whose key belongs to at least two different sets."""
    several = index.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("key")
    return index.join(several, "key", "left_semi").distinct()


def _difference() -> Column:
    """A lower bound of the number of shingles that only one of the sides ``a`` and ``b`` has."""
    return sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _may_link(percent: int) -> Column:
    """Whether ``a`` and ``b`` are apart and their sketches leave room for enough common shingles."""
    both = F.col("a.n") + F.col("b.n")
    return (F.col("a.component") != F.col("b.component")) & ((both - _difference()) * (100 + percent) >= 2 * percent * both)


@F.pandas_udf(LongType())
def common_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two packed shingle sets."""
    pairs = zip(a, b)
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in pairs], dtype="int64")


@F.pandas_udf(LongType())
def least_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """Places in which two wide sketches differ, after folding the wider one."""
    result = []
    for x, y in zip(a, b):
        size = min(len(x), len(y))
        apart = _folded(np.frombuffer(x, np.uint8), size) ^ _folded(np.frombuffer(y, np.uint8), size)
        result.append(int(np.bitwise_count(apart).sum()))
    return pd.Series(result, dtype="int64")


def _wanted_sets(docs: DataFrame, width: int, table: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and packed shingles of each of ``nodes``, and of a few others.

    A bitmap of fixed size (1 MB) selects the rows whose texts are hashed, one for each node.
    """
    rows = table.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("row_key").alias("row_key"))
    place = F.pmod(F.col("row_key"), F.lit(BITMAP_PLACES)) + 1
    bits = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    shared = docs.sparkSession.sparkContext.broadcast({r["part"]: bytes(r["bits"]) for r in bits})

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [shared.value.get(i + 1, bytes(4096)) for i in range(BITMAP_PLACES // 32768)]
        wanted = np.unpackbits(np.frombuffer(b"".join(parts), np.uint8), bitorder="little").astype(bool)
        for frame in frames:
            chosen = frame["text"][wanted[frame["row_key"].to_numpy() % BITMAP_PLACES]]
            for texts in grouped(chosen):
                sets = shingle_sets(texts, width)
                yield pd.DataFrame({"node": [_node(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    found = _keyed_texts(docs).select("row_key", "text").mapInPandas(build, "node bigint, shingles binary")
    return found.repartition("node").dropDuplicates(["node"])


def _links(scratch: Scratch, docs: DataFrame, width: int, table: DataFrame, sketches: DataFrame, pairs: DataFrame,
           percent: int) -> DataFrame:
    """The ``pairs`` (``src``, ``dst``, ``both`` = sum of set sizes) whose similarity is high enough.

    The wide sketches settle most pairs of long texts that share a passage only.
    """
    sketched = (
        pairs.distinct().join(sketches.select(F.col("node").alias("src"), F.col("wide").alias("a")), "src")
        .join(sketches.select(F.col("node").alias("dst"), F.col("wide").alias("b")), "dst")
        .select("src", "dst", "both", least_difference("a", "b").alias("apart")))
    pairs = scratch.keep(sketched.where((F.col("both") - F.col("apart")) * (100 + percent) >= 2 * percent * F.col("both"))
                         .drop("apart"))
    nodes = pairs.select(F.col("src").alias("node")).union(pairs.select("dst")).distinct()
    known = _wanted_sets(docs, width, table, nodes)
    return scratch.keep(
        pairs.join(known.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
        .join(known.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst")
        .select("src", "dst", "both", common_shingles("a", "b").alias("common"))
        .where(F.col("common") * (100 + percent) >= percent * F.col("both"))
        .select("src", "dst"))


def _pair() -> list[Column]:
    return [F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst"),
            (F.col("a.n") + F.col("b.n")).alias("both")]


def _nearest_partners(members: DataFrame, sketches: DataFrame, order: Column, count: int, percent: int) -> DataFrame:
    """For every set the ``count`` most similar, by sketch, of those that are first by ``order`` under its keys."""
    first = members.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node", "component")).alias("p"))
    met = members.join(first, "key").where(F.col("component") != F.col("p.component")).select(
        "node", F.col("p.node").alias("partner")).distinct()
    sides = (
        met.join(sketches.select("node", F.struct("node", "n", "sketch", F.lit(0).alias("component")).alias("a")), "node")
        .join(sketches.select(F.col("node").alias("partner"),
                           F.struct("node", "n", "sketch", F.lit(1).alias("component")).alias("b")), "partner")
        .where(_may_link(percent)).select("node", F.struct(_difference().alias("apart"), *_pair()).alias("pair")))
    best = sides.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("pair")), 1, count).alias("pairs"))
    return best.select(F.explode("pairs").alias("pair")).select("pair.src", "pair.dst", "pair.both")


def _still_apart(scratch: Scratch, members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with their component so far, under the keys that several components share."""
    labelled = members.select("key", "node").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    apart = scratch.keep(labelled.join(several.select("key"), "key", "left_semi"))
    scratch.free(members)
    return apart


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when the intersection of their sets of distinct
    ``width``-word shingles has at least ``percent`` percent of the union's size
    (``percent`` over 50).  Returns per document ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that links lead to, and ``row_key``.

    Documents with a null text or without words have no shingles and form
    their own component.  Repeated rows stay repeated and are linked.  Rows
    with a null ``doc_id`` take part; they get the component of the rest of
    their group, or null if they are alone.  Sets are identified by 64-bit
    hashes of their content.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        return checkpointed(_components(scratch, docs, width, percent), "near-duplicates")


def _components(scratch: Scratch, docs: DataFrame, width: int, percent: int) -> DataFrame:
    bits = _bucket_bits(docs)
    whole = scratch.keep(shingle_table(docs, width, bits))
    levels, frequent = bucket_levels(whole, bits)
    table = scratch.keep(whole.where("slice is null").select("doc_id", "row_key", "n_shingles", "node"))
    sketches = scratch.keep(whole.where("n_shingles > 0").groupBy("node").agg(
        F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide")))
    scratch.free(whole)
    index = scratch.keep(index_table(docs, width, levels, frequent, percent))
    members = scratch.keep(shared_keys(index))
    scratch.free(index)

    alone = members.withColumn("component", F.col("node"))
    links = _links(scratch, docs, width, table, sketches, _nearest_partners(alone, sketches, F.col("node"), 1, percent), percent)
    apart = _still_apart(scratch, members, links)
    random = F.xxhash64("key", "node")
    links = links.union(_links(scratch, docs, width, table, sketches, _nearest_partners(apart, sketches, random, 2, percent), percent))
    apart = _still_apart(scratch, apart, links).join(sketches.drop("wide"), "node")
    rest = apart.alias("a").join(apart.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                                 & _may_link(percent)).select(*_pair())
    components = connected_components(links.union(_links(scratch, docs, width, table, sketches, rest, percent)))

    of_doc = table.select("doc_id", "row_key", "n_shingles", "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = scratch.keep(of_doc.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id")))   # stored, so that the join can split a large component
    return of_doc.join(smallest, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "row_key")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    All documents without words stay, but of equal rows only one does.
    """
    groups = near_duplicate_components(docs, width, percent)
    group = F.when(F.col("n_shingles") > 0, F.struct(F.lit(True).alias("words"), F.col("component_id").alias("id"))).otherwise(
        F.struct(F.lit(False).alias("words"), F.col("row_key").alias("id")))
    kept = groups.groupBy(group.alias("group")).agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    names = docs.columns
    keyed = docs.withColumn("_row_key", row_key())
    return keyed.join(checkpointed(kept.select(F.col("first.row_key").alias("_row_key")), "kept"), "_row_key",
                      "left_semi").dropDuplicates(["_row_key"]).select(*names)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 4-word shingle sets are at least 85% similar."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4, percent=85).drop(
        "row_key")
