"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged, together


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of each node that has an edge.

    ``edges`` has columns a and b; returns node and component. Each step links every
    node's larger neighbours, then its smaller ones, to its smallest neighbour, which
    turns any component into a star in few steps. A node with many neighbours is
    summed up before its edges are dealt out, and each step is written to the
    shared folder, so neither a task nor the driver ever holds a component.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = together(staged(links, "components")), None
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = together(staged(small.select("e.*").filter("a <> b").distinct(), "components"))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
    return together(staged(found, "components"))
