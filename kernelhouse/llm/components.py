"""Connected components of a distributed edge list by alternating star contractions.

Every node first points its larger neighbours at the smallest node it knows (large star), then its smaller ones
(small star).  Each step is a combining aggregate and a join that adaptive execution can split on hub nodes; no
neighbour list is ever gathered in one place, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to the smallest node of its component.

    ``edges`` has two long columns; self-loops, repeats and either direction are fine, rows with a null are
    ignored.  Returns ``node, component``; a component's smallest node is included.
    """
    a, b = edges.columns[:2]
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a != b").distinct())
    before = None
    while True:
        # A fixed point of both stars is a set of stars: each node points at its component's smallest.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
