"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.frames import saved


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the least node among them and the node itself."""
    both = links if larger_only else links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("least")).withColumn("least", F.least("w", "least"))
    near = both.join(least, F.col("u") == F.col("w"))
    if larger_only:
        tied = near.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select(F.col("w").alias("u"), F.col("least").alias("v")))
    else:
        tied = near.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return tied.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node it can reach, for links (``a``, ``b``).

    Alternates between tying larger neighbours and smaller neighbours to the least one, until
    every node hangs on the least of its component. Rounds grow with the logarithm of the
    number of nodes. Only nodes with a link to another node are returned.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())

    before, after = None, state(edges)
    while after != before:
        edges = saved(_toward_least(_toward_least(edges, False), True))
        before, after = after, state(edges)
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(members.select("component", "component").distinct())
