"""The stop network as a graph: points linked by consecutive logged stops.

Edges come from the ordered stop events of every trip.  They are reduced
to distinct (from, to) pairs with a weight before any iteration, so the
iterative algorithms below work on a graph the size of the network, not of
the stop history.  Each algorithm is a loop of ordinary joins and
aggregates; ``DataFrame.checkpoint()`` (under the session's checkpoint
folder) cuts the lineage every few steps, so a lost executor recomputes at
most one block of steps and the plan never grows without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busyard.operators.stops import TRIP_KEY, distinct_stops
from busyard.session import checkpoint_root

#: Central transit center of the network, the default origin of travel times.
HUB_POINT = 100000


def consecutive_stops(stop_visits: DataFrame) -> DataFrame:
    """Pairs (a, b) of consecutive distinct stop events of each trip, ordered by event_no."""
    w = Window.partitionBy(*TRIP_KEY).orderBy("event_no")
    s = distinct_stops(stop_visits)
    return s.select(
        F.col("point_id").alias("src"),
        F.lead("point_id").over(w).alias("dst"),
        F.col("nom_arr_time").alias("src_time"),
        F.lead("nom_arr_time").over(w).alias("dst_time"),
        F.lead("event_no").over(w).alias("next_event"),
    ).where(F.col("next_event").isNotNull())


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stop_network_components(stop_visits: DataFrame, block: int = 6) -> DataFrame:
    """Connected parts of the undirected stop network: smallest reachable point id and part size.

    Minimum-label propagation: each step every vertex takes the smallest
    label among itself and its neighbours (a self-loop keeps its own label,
    so a step reads the previous labels once and the plan grows linearly
    within a block).  After each block the labels are checkpointed and
    each vertex also takes its label's label (pointer jumping), which
    shortens long chains.  Labels always name a vertex of the same part, so
    the result is exact; the loop ends after a block that changes nothing.
    """
    pairs = consecutive_stops(stop_visits).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    vertices = stop_visits.select(F.col("point_id").alias("src")).distinct()
    edges = _checkpoint(
        pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .unionByName(vertices.select("src", F.col("src").alias("dst")))
        .distinct()
    )
    labels = _checkpoint(vertices.select(F.col("src").alias("id"), F.col("src").alias("label")))
    while True:
        nxt = labels
        for _ in range(block):
            nxt = (
                nxt.join(edges.withColumnRenamed("src", "id"), "id")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.min("label").alias("label"))
            )
        nxt = _checkpoint(nxt)
        parent = nxt.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        nxt = _checkpoint(
            nxt.join(parent, "label", "left").select("id", F.least("label", F.coalesce("grand", "label")).alias("label"))
        )
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        labels = nxt
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("points"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("point_id"), F.col("label").alias("component"), "points"
    )


def scheduled_segments(stop_visits: DataFrame) -> DataFrame:
    """Directed segments (src, dst, seconds): scheduled time between consecutive stops, minimum per pair."""
    p = consecutive_stops(stop_visits).where(
        F.col("src_time").isNotNull()
        & F.col("dst_time").isNotNull()
        & (F.col("src") != F.col("dst"))
        & (F.col("dst_time") >= F.col("src_time"))
    )
    return p.groupBy("src", "dst").agg(F.min(F.col("dst_time") - F.col("src_time")).alias("w"))


def scheduled_travel_time(stop_visits: DataFrame, origin: int = HUB_POINT, block: int = 8) -> DataFrame:
    """Shortest scheduled travel time from ``origin`` to every reachable point (transfers cost nothing).

    Bellman-Ford relaxation: each step extends every known distance by one
    segment (or by a zero-length self-loop, which keeps it) and keeps the
    minimum per point, reading the previous distances once.  Steps run in
    blocks between checkpoints; the loop ends after a block that improves
    nothing.  Weights are non-negative, so the result is exact.
    """
    spark = stop_visits.sparkSession
    segments = scheduled_segments(stop_visits)
    points = segments.select("src").union(segments.select("dst")).union(spark.createDataFrame([(int(origin),)], "src long")).distinct()
    edges = _checkpoint(segments.unionByName(points.select("src", F.col("src").alias("dst"), F.lit(0).cast("long").alias("w"))))
    dist = spark.createDataFrame([(int(origin), 0)], "id long, d long")
    while True:
        nxt = dist
        for _ in range(block):
            nxt = (
                nxt.join(edges.withColumnRenamed("src", "id"), "id")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.min(F.col("d") + F.col("w")).alias("d"))
            )
        nxt = _checkpoint(nxt)
        improved = nxt.join(dist.withColumnRenamed("d", "old"), "id", "left").where(
            F.col("old").isNull() | (F.col("d") < F.col("old"))
        )
        dist = nxt
        if improved.isEmpty():
            break
    return dist.select(F.col("id").alias("point_id"), F.col("d").alias("travel_seconds"))


def transfer_hub_rank(
    stop_visits: DataFrame, damping: float = 0.85, tol: float = 1e-4, block: int = 4
) -> DataFrame:
    """PageRank of stop points over observed consecutive-stop movements (weighted edges).

    rank(v) = (1 - d)/N + d * (sum of rank(u) * w(u, v) / out(u) over edges
    into v + rank mass of points without out-edges / N), ranks summing to 1.

    With uniform teleport and dangling mass spread uniformly, that vector is
    proportional to the fixed point of y = b + A y, with b = (1 - d)/N and A
    the damped transition matrix that simply drops the dangling points'
    mass.  Each step pushes the previous vector along the edges (one join, one
    aggregate), so no table outgrows the edges and points, and one
    normalisation at the end gives the ranks.  The loop stops when no value
    moved by more than ``tol`` (relative) over a block of steps.
    """
    pairs = consecutive_stops(stop_visits).where(F.col("src") != F.col("dst"))
    weights = pairs.groupBy("src", "dst").agg(F.count("*").cast("double").alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out"))
    edges = _checkpoint(
        weights.join(out_w, "src").select(F.col("src").alias("id"), "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("a"))
    )
    vertices = _checkpoint(stop_visits.select(F.col("point_id").alias("id")).distinct())
    b = vertices.withColumn("v", F.lit((1.0 - damping) / max(vertices.count(), 1)))
    y = b
    while True:
        prev = y
        for _ in range(block):
            pushed = y.join(edges, "id").select(F.col("dst").alias("id"), (F.col("v") * F.col("a")).alias("v"))
            y = pushed.unionByName(b).groupBy("id").agg(F.sum("v").alias("v"))
        y = _checkpoint(y)
        moved = y.join(prev.select("id", F.col("v").alias("old")), "id").agg(
            F.max(F.abs(F.col("v") - F.col("old")) / F.col("old")).alias("m")
        ).first()["m"]
        if moved is None or moved < tol:
            break
    total = y.agg(F.sum("v")).scalar()
    return y.select(F.col("id").alias("point_id"), (F.col("v") / total).alias("rank"))
