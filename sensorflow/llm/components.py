"""Connected components of a graph held as a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpointed


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links neighbours of each node to the smallest of them: its larger neighbours, or else it and its smaller ones."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a")
    if large:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable (``component``) for every ``node`` of the edges (``a``, ``b``) but the smallest itself.

    Each round writes its edges to the shared checkpoint folder, so a lost executor costs one round at
    most.  The edges end as stars around the smallest nodes.  The number of rounds grows with the
    logarithm of the longest chain.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = checkpointed(edges.where("a != b").select(larger, smaller).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = checkpointed(_star(_star(edges, large=True), large=False))
