"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.tables import stored


def _star(pairs: DataFrame) -> DataFrame:
    """Each ``node`` and ``near`` node with ``hub``, the smallest of the node and its neighbours."""
    hubs = pairs.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("hub"))
    return pairs.join(hubs, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
        edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    return (_star(both).where("near > node")
            .select(F.col("hub").alias("a"), F.col("near").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    starred = _star(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    return (starred.select(F.col("hub").alias("a"), F.explode(F.array("near", "node")).alias("b"))
            .where("a < b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` has the integer columns ``a`` and ``b``; direction, repeats, loops and rows
    with a null don't matter.  Returns ``node`` and ``component``, the smallest node that
    can be reached.  Nodes that are the smallest of their component are included; an
    empty table gives an empty result.  Each round is stored, so lineage stays short.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        # The forest no longer changes once both steps give back the same edges.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "edges")
    members = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(edges.select("a", "a").distinct())
