"""Connected components of large graphs held as edge DataFrames.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) needs O(log^2 n) rounds of
one aggregate and one join each. Every round's edges are checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor costs
one round at most. Links are given as star edges (member, representative),
never as all pairs within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.session import shared_root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points the context's checkpoint folder at the session's shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    mins = both.groupBy("src").agg(F.min("dst").alias("md")).select(
        "src", F.least("md", "src").alias("m")
    )
    out = both.where(F.col("dst") > F.col("src")).join(mins, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    small = both.where(F.col("dst") <= F.col("src"))
    mins = small.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = small.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hub = mins.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hub).where(F.col("src") != F.col("dst")).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with component = the smallest node id in it.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (direction ignored). Nodes without edges are their own component.
    """
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where(
        F.col("src") != F.col("dst")
    ).distinct().checkpoint()
    while True:
        before = e
        # One reliable checkpoint per round: the large star reads a
        # checkpointed frame, so lineage never grows past two steps.
        e = _small_star(_large_star(e)).checkpoint()
        # Both frames are sets, so equal sizes and no new edge mean no change.
        if e.count() == before.count() and e.exceptAll(before).limit(1).count() == 0:
            break
    # After convergence every component is a star around its smallest node.
    label = _undirected(e).groupBy("src").agg(F.min("dst").alias("md")).select(
        "src", F.least("md", "src").alias("component")
    )
    n = nodes.select(F.col("node").cast("long")).distinct()
    return n.join(label.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def star_edges(members: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    One edge per (member, group) instead of all pairs; a group holding a
    large share of the members is reduced by a map-side ``min`` first.
    """
    m = members.select(F.col(member).alias("src"), F.col(group).alias("_g")).where(
        F.col("_g").isNotNull() & F.col("src").isNotNull()
    )
    rep = m.groupBy("_g").agg(F.min("src").alias("dst"))
    return m.join(rep, "_g").select("src", "dst").where(F.col("src") != F.col("dst"))
