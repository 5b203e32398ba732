"""A Merkle tree over a data set, with a proof for every row.

Each row is a leaf: the SHA-256 of its columns.  The leaves of one group (here, of
one language) form a tree in which neighbouring nodes are hashed in twos; the
group roots form the tree above them.  A row's proof is the list of its
siblings on the way to the root: whoever holds the root can check one row
without reading the others.

Trees are cut into superblocks of ``2 ** height`` neighbouring nodes.  On the way
up, every superblock is reduced to its root, which is a node of the layer above.  On
the way down, the nodes of each superblock are cogrouped with the siblings that
it needs from outside; one task call rebuilds the superblock, joins the inner and
the outer part of every proof and, at the bottom, folds each leaf to the root.
No task ever holds more than one superblock, whatever the size of a group.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import checkpointed

HEIGHT = 12        # levels of a superblock
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64        # characters of a digest

_PLACE = "tree string, block bigint, "


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes; ``changed`` replaces fields."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def parent(nodes: str) -> str:
    """The node above some neighbouring nodes, given as one text."""
    return sha256(nodes.encode()).hexdigest()


def levels_of(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and every level above them, ``height`` levels in all."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([parent("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The sibling of node ``at`` on every level but the last, empty where it has none."""
    found = []
    for level in levels[:-1]:
        other = at ^ 1
        found.append(level[other] if other < len(level) else "")
        at >>= 1
    return found


def packed(at: int, found: list[str]) -> str:
    """A proof as one text: per level ``L`` or ``R``, the side on which the sibling stands, and its digest; ``-`` without one."""
    return "".join("-" if not node else ("L" if at >> i & 1 else "R") + node for i, node in enumerate(found))


def unpacked(proof: str) -> list[tuple[str, str]]:
    """The steps of a packed proof: side and digest."""
    steps, at = [], 0
    while at < len(proof):
        size = 0 if proof[at] == "-" else DIGEST
        steps.append((proof[at], proof[at + 1:at + 1 + size]))
        at += 1 + size
    return steps


def folded(node: str, proof: str) -> str:
    """The root that a node and its proof lead to."""
    for side, other in unpacked(proof):
        node = parent(other + node if side == "L" else node + other)
    return node


def _placed(nodes: DataFrame, height: int) -> DataFrame:
    """Nodes with their superblock, from their ``position`` in a tree of ``size`` nodes, and the ``levels`` to reduce it by."""
    levels = F.when(F.col("size") > 1, F.least(F.lit(height), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    return nodes.withColumns({"block": F.shiftright("position", height), "levels": levels.cast("int")})


def _reduced(nodes: DataFrame, height: int) -> DataFrame:
    """The layer above: the root of every superblock."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        root = levels_of(list(rows["node"]), int(rows["levels"].iloc[0]))[-1][0]
        return rows.iloc[:1].assign(node=root)[["tree", "block", "node", "size"]]

    roots = nodes.select("tree", "block", "position", "node", "size", "levels").groupBy("tree", "block").applyInPandas(
        reduce, _PLACE + "node string, size bigint")
    size = F.ceil(F.col("size") / F.lit(1 << height)).cast("bigint")
    return _placed(roots.select("tree", F.col("block").alias("position"), "node", size.alias("size")), height)


def _with_proofs(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """``proof`` of every node of a layer, as the ``outer`` proof of the superblock below it."""
    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        levels, rest = levels_of(list(rows["node"]), int(rows["levels"].iloc[0])), above["proof"].iloc[0]
        return pd.DataFrame({"tree": rows["tree"], "block": rows["position"],
                             "proof": [packed(i, siblings(levels, i)) + rest for i in range(len(rows))]})

    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        join, _PLACE + "proof string")


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The layers of the trees, from the given nodes to the single roots."""
    layers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        layers.append(checkpointed(_reduced(layers[-1], height), "layer"))
        largest = -(-largest // (1 << height))
    return layers


def _down(layers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs for the superblocks of the lowest layer, given those of the trees' roots."""
    for nodes in reversed(layers[1:]):
        outer = _with_proofs(nodes, outer)
    return outer


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``position`` in their tree and the tree's ``size``.

    Rows are sorted over many tasks; what each task holds of a tree is counted, and a running
    sum over the tasks gives the positions.  A tree has one row per task there, whatever its size.
    """
    order = [F.col("tree"), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    part = F.spark_partition_id()
    rows = checkpointed(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", part.alias("part"), F.monotonically_increasing_id().alias("row")), "leaves")
    counts = rows.groupBy("part", "tree").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = checkpointed(counts.select("part", "tree", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("start"),
                                        F.sum("n").over(tree).alias("size")), "starts")
    return rows.join(starts, ["part", "tree"]).withColumn("position", F.col("row") + F.col("start")).drop(
        "part", "row", "start")


def manifest(docs: DataFrame, tampered: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """A leaf and a proof for every row of ``docs``, and the check of both against the root.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns are ignored.  Rows of one
    ``lang`` form a tree in order of ``doc_id`` (null first; equal ones by leaf, so repeated rows each have a place), and
    the languages' roots form the tree above, null first.  ``tampered`` is the number of characters that a row
    claims when it is checked (default: its own); ``height`` sets the size of a superblock, not the result.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the language), ``root``, ``proof`` (see :func:`packed`),
    ``proof_sha256`` of its digests, ``folded_root``, to which the checked leaf and the proof lead, and
    ``verified``, whether that is the root.  An empty table gives an empty result.
    """
    claimed = leaf_digest() if tampered is None else leaf_digest(n_chars=tampered)
    leaves = docs.select(
        "doc_id", leaf_digest().alias("leaf"), claimed.alias("claimed"),
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"))
    leaves = checkpointed(_placed(_numbered(leaves), height).withColumnRenamed("leaf", "node").withColumn(
        "doc_id", F.col("doc_id").cast("string")), "places")   # pandas would round integers beside a null
    layers = _layers(leaves, height)

    subroots = layers[-1].select("tree", "node").withColumnsRenamed({"tree": "lang", "node": "leaf"})
    subroots = _numbered(subroots.select("lang", "leaf", F.lit("").alias("tree"), F.col("lang").alias("doc_id")))
    subroots = checkpointed(_placed(subroots, height).withColumnRenamed("leaf", "node"), "subroots")
    upper = _layers(subroots, height)
    top = upper[-1].select("tree", F.lit(0).cast("bigint").alias("block"), F.lit("").alias("proof"))
    above = _with_proofs(subroots, _down(upper, top)).drop("tree")
    named = subroots.select("lang", "node", F.col("position").alias("block"))
    roots = checkpointed(named.join(above, "block").select(
        F.col("lang").alias("tree"), F.lit(0).cast("bigint").alias("block"), "proof", F.col("node").alias("subroot")), "roots")
    root = upper[-1].select("node").first()
    checked = _checked(layers, roots, root["node"] if root else "")
    return checked.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _checked(layers: list[DataFrame], roots: DataFrame, root: str) -> DataFrame:
    """The last exchange: every leaf's whole proof, and what the leaf and the proof fold to."""
    def check(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        levels, known = levels_of(list(rows["node"]), int(rows["levels"].iloc[0])), above.iloc[0]
        proofs = [packed(i, siblings(levels, i)) + known["proof"] for i in range(len(rows))]
        ends = [folded(node, proof) for node, proof in zip(rows["claimed"], proofs)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": known["subroot"], "root": root,
            "proof": proofs, "proof_sha256": [parent("".join(d for _, d in unpacked(p))) for p in proofs],
            "folded_root": ends, "verified": [end == root for end in ends]})

    outer = _down(layers, roots.select("tree", "block", "proof")).join(roots.select("tree", "subroot"), "tree")
    return layers[0].groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        check, "doc_id string, leaf string, subroot string, root string, proof string, proof_sha256 string, "
               "folded_root string, verified boolean")


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked after one row in seven claims one character more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return manifest(docs, F.col("n_chars") + F.when(chosen, 1).otherwise(0)).drop("proof")
