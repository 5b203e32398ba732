"""Connected components by star contraction.

Each round replaces the edges of every node by edges to the smallest node it
can see, first among its larger and then among its smaller neighbours.  The
number of rounds grows with the logarithm of the longest chain, not with its
length.  Edges are written between rounds, so a lost executor recomputes one
round at most, and only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import checkpointed


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return both.where("dst > src").join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``src`` > ``dst`` on entry)."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    linked = edges.join(smallest, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return linked.union(smallest.select("src", F.col("low").alias("dst"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (``src``, ``dst``) with their component.

    Returns one row per node that has an edge to another node: ``node`` and
    ``component``, the smallest node of its component.  Edges with a null end
    and edges from a node to itself are ignored.
    """
    current = checkpointed(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), "edges")
    before = _fingerprint(current)
    while before[0]:
        current = checkpointed(_smaller_to_smallest(_larger_to_smallest(current)), "edges")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
