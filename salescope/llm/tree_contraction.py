"""Sums over every subtree of a forest, in rounds whose number grows with the logarithm of its size.

Going up level by level takes as many rounds as the deepest branch has nodes. Instead, each round
rakes all leaves into their parents and compresses chains of nodes with a single child by taking
out every other node. Afterwards the nodes taken out are put back, last ones first, and get their
sums from the node that stood below them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.frames import saved


def subtree_sums(tree: DataFrame, *values: str) -> DataFrame:
    """``node`` and the sums of whole-number columns ``values`` over the node and all below it.

    ``tree`` has one row for each ``node``, with its ``parent`` (null for a root; otherwise a node
    of the table), its ``depth`` and the values, none of them null. Joins run between single rows
    of a node, and children are added up before they move, so a node with very many children
    loads no task more than others.
    """
    after = [f"after_{v}" for v in values]  # what nodes taken out between a node and its parent held
    parents = tree.select(F.col("parent").alias("node")).where("node IS NOT NULL").distinct().withColumn("inner", F.lit(True))
    alive = saved(tree.join(parents, "node", "left").select(
        "node", "parent", "depth", F.col("inner").isNull().alias("leaf"), *(F.col(v).cast("bigint") for v in values),
        *(F.lit(0).cast("bigint").alias(a) for a in after)))
    levels = int(alive.agg(F.max("depth")).first()[0] or 0).bit_length() or 1
    done, removed, turn = [], [], 0
    while not alive.isEmpty():
        done.append(alive.where("leaf").select("node", *values))
        raked = alive.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~F.col("leaf")).alias("left"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("child"),
            *(F.sum(F.when(F.col("leaf"), F.col(v) + F.col(a)).otherwise(0)).alias(f"raked_{v}") for v, a in zip(values, after, strict=True)))
        # neighbours in a chain differ in some bit of their depth, so every chain gets shorter
        chosen = (F.col("left") == 1) & F.col("parent").isNotNull() & (F.shiftright("depth", turn % levels) % 2 == 1)
        inner = saved(alive.where("NOT leaf").join(raked, "node").select(
            "node", "parent", "depth", (F.col("left") == 0).alias("leaf"), "child", chosen.alias("chosen"),
            *((F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values), *after))
        turn += 1
        if inner.where("chosen").isEmpty():
            alive = inner.drop("child", "chosen")
            continue
        above = inner.where("chosen").select(F.col("child").alias("node"), F.col("node").alias("out"), F.col("parent").alias("next"),
                                             *(F.col(c).alias(f"out_{c}") for c in (*values, *after)))
        linked = saved(inner.join(above, "node", "left").withColumn("cut", F.col("out").isNotNull() & ~F.col("chosen")))
        cut = linked.where("cut")
        removed.append(cut.select(F.col("out").alias("node"), F.col("node").alias("below"),
                                  *((F.col(f"out_{v}") + F.col(a)).alias(v) for v, a in zip(values, after, strict=True))))
        alive = saved(linked.join(cut.select(F.col("out").alias("node")), "node", "left_anti").select(
            "node", F.when(F.col("cut"), F.col("next")).otherwise(F.col("parent")).alias("parent"), "depth", "leaf", *values,
            *(F.when(F.col("cut"), F.col(a) + F.col(f"out_{v}") + F.col(f"out_{a}")).otherwise(F.col(a)).alias(a)
              for v, a in zip(values, after, strict=True))))
    for out in reversed(removed):
        known = reduce(DataFrame.union, done).select(F.col("node").alias("below"), *(F.col(v).alias(f"below_{v}") for v in values))
        done.append(saved(out.join(known, "below").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))))
    return reduce(DataFrame.union, done) if done else alive.select("node", *values)
