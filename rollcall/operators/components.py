"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) for all nodes of ``links`` (``a``, ``b``).

    In each round every node moves to the first of its neighbours and itself in
    a random order, and links are drawn between the places moved to.  Links
    shrink by a constant factor a round, for long chains too.
    """
    order = lambda node: F.struct(F.xxhash64(node).alias("turn"), F.col(node).alias("node"))
    links = links.where("a <> b")
    links = saved(links.union(links.select("b", "a")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        first = F.least(F.min(order("b")), order("a"))["node"]
        move = saved(links.groupBy("a").agg(first.alias("to")).withColumnRenamed("a", "node"), "moves")
        moves.append(move)
        a, b = (move.select(F.col("node").alias(side), F.col("to").alias(f"{side}_to")) for side in "ab")
        moved = links.join(a, "a").join(b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = saved(moved.where("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = moves[0]
    for move in moves[1:]:
        further = move.select(F.col("node").alias("to"), F.col("to").alias("further"))
        ends = ends.join(further, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
    ends = saved(ends, "ends")
    smallest = ends.groupBy("to").agg(F.min("node").alias("component"))
    return ends.join(smallest, "to").select("node", "component")
