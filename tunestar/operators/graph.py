"""Graph algorithms on edge DataFrames.

PageRank runs one join and one aggregation per round.  Edges stay partitioned
by their source and nodes by their name, so a round moves the ranks and the
pre-aggregated inflows, never the edges.  Every few rounds the ranks are
written to the shared folder, so the plan stays small and a lost executor
repeats a few rounds at most.  Two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.components import connected_components
from tunestar.operators.partitions import partitions_for
from tunestar.session import checkpointed

CHECKPOINT_EVERY = 5


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return checkpointed(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 300) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted directed ``edges``
    (``src``, ``dst``, ``weight``).  Nodes without out-edges spread their rank
    evenly over all nodes; ranks sum to 1.  Stops when the L1 change of a
    round falls below ``tol``, and raises an error if ``max_rounds`` are not enough."""
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    edges = checkpointed(edges, "edges")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    parts = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), partitions_for(edges.count()))
    share = checkpointed(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    share = share.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    base = checkpointed(
        nodes.join(has_out, "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    ).repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = checkpointed(base.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        incoming = (
            share.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        teleport = (1.0 - damping) / n + damping * dangling / n
        new = base.join(incoming, "node", "left").select(
            "node", "has_out", (F.lit(teleport) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        new = _keep(new, round_no)
        stats = new.join(ranks.select("node", F.col("rank").alias("old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks, dangling = new, stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds; allow more or a larger tol")
    share.unpersist()
    base.unpersist()
    return ranks.select("node", "rank")


def bipartite_components(pairs: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) text pairs.

    Returns (left, component) with the component's smallest left value.
    """
    # The marks keep equal values of both sides apart and sort left ones first.
    edges = pairs.select(F.concat(F.lit("0"), "left").alias("src"), F.concat(F.lit("1"), "right").alias("dst"))
    return connected_components(edges).where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("left"), F.expr("substring(component, 2)").alias("component"))
