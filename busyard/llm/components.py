"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busyard.session import checkpoint_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-link the larger (or the smaller) neighbours of every node to its least neighbour."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = around.join(least, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``; the component is its least node.

    Alternates two star operations until nothing changes; each keeps the
    components and shortens the paths, so the number of rounds grows with the
    logarithm of the longest path.  Every round is saved to the session's
    checkpoint folder, so a lost executor costs one round at most.  Nodes
    without links do not appear.
    """
    checkpoint_root(links.sparkSession)
    edges, before = links.select("a", "b").where("a <> b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
