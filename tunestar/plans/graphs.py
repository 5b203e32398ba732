"""Graph jobs over listening behaviour: artist PageRank and communities from
in-session transitions, and listener components linked by shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.components import connected_components
from tunestar.operators.graph import bipartite_components, pagerank
from tunestar.plans.sequences import known_plays, transitions
from tunestar.schemas import PLAY_PAGE
from tunestar.session import checkpointed
from tunestar.sources import raw


def artist_transition_edges(events: DataFrame) -> DataFrame:
    """(src, dst, weight): how often a play of artist src is followed by one of
    a different artist dst within a listener's session."""
    t = transitions(events, "artist").where(F.col("from_value") != F.col("to_value"))
    return t.groupBy(F.col("from_value").alias("src"), F.col("to_value").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def artist_transition_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    nodes = known_plays(events, "artist").select(F.col("artist").alias("node")).distinct()
    ranks = pagerank(nodes, artist_transition_edges(events), damping)
    return ranks.select(F.col("node").alias("artist"), "rank")


def listener_components(events: DataFrame) -> DataFrame:
    """Listeners grouped by paths through song titles they both played."""
    pairs = events.where(
        (F.col("page") == PLAY_PAGE) & (F.col("userId") != "") & F.col("song").isNotNull()
    ).select(F.col("userId").alias("left"), F.col("song").alias("right"))
    return bipartite_components(pairs).select(F.col("left").alias("user_id"), "component")


def artist_communities(events: DataFrame) -> DataFrame:
    """Artist communities from the undirected transition graph.

    Each artist links to its closest neighbour: the largest transition weight
    in either direction relative to both artists' total weights (so popular
    hubs do not attract everyone), ties to the smallest name; communities are
    the connected components of these links, named by their smallest artist.
    Dense graphs where label propagation collapses into one community still
    split into chains of mutually close artists.  Artists without
    transitions form their own community.
    """
    # Each pair of artists is counted, stored and scored once, not once for each direction.
    t = transitions(events, "artist").where(F.col("from_value") != F.col("to_value"))
    pairs = checkpointed(
        t.groupBy(F.least("from_value", "to_value").alias("a"), F.greatest("from_value", "to_value").alias("b"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight")), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("a"), "weight")
    totals = checkpointed(ends.groupBy("a").agg(F.sum("weight").alias("total")), "totals")
    scored = pairs.join(totals, "a").join(totals.select(F.col("a").alias("b"), F.col("total").alias("b_total")), "b").select(
        "a", "b", (F.col("weight") / F.sqrt(F.col("total") * F.col("b_total"))).alias("affinity"))
    affinity = F.col("affinity")
    strongest = scored.select(F.explode(F.array(F.struct("a", "b", "affinity"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "affinity"))).alias("link")).select("link.*").groupBy("a").agg(F.min_by("b", F.struct(-affinity, F.col("b"))).alias("b"))
    components = connected_components(strongest.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    nodes = known_plays(events, "artist").select(F.col("artist").alias("node")).distinct()
    labels = nodes.join(components, "node", "left").select(
        F.col("node").alias("artist"), F.coalesce("component", F.col("node")).alias("community")
    )
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community").select("artist", "community", "community_size")


def artist_transition_pagerank_job(spark, data_dir):
    """PageRank of artists over in-session artist-to-artist transitions."""
    return artist_transition_pagerank(raw.log_events(spark, data_dir))


def listener_components_job(spark, data_dir):
    """Listener components linked through song titles they both played."""
    return listener_components(raw.log_events(spark, data_dir))


def artist_communities_job(spark, data_dir):
    """Artist communities: components of each artist's strongest-transition link."""
    return artist_communities(raw.log_events(spark, data_dir))
