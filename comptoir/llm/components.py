"""Connected components of a link table by alternating large-star and small-star steps.

Each step points a node's neighbours at its smallest neighbour, which keeps the
components and shortens the paths, so the number of steps grows with the logarithm
of the longest path.  Nothing but two numbers per step reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.scratch import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    edges, before = scratch_table(edges, "links"), None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("lowest"))
        large = both.join(lowest, "node").where("to > node").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        lowest = large.groupBy("node").agg(F.min("to").alias("lowest"))
        small = large.join(lowest, "node").where("to > lowest").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        edges = scratch_table(small.union(lowest).distinct(), "links")
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
