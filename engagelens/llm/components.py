"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.llm.storage import saved


def _state(edges: DataFrame) -> tuple:
    """Tells whether two sets of edges are the same."""
    code = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 20))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``).

    The component is the smallest node that can be reached. Each step hangs the
    neighbours of a node under the smallest of them, first the larger ones and then
    the smaller ones, which flattens any component to a star in about as many steps as
    the logarithm of its size. Steps are written out, so a lost executor costs one step.
    Edges may repeat and join a node to itself; an edge with a null end is left out.
    """
    known = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    known = saved(known.distinct(), "components")
    before, state = None, _state(known)
    while state != before:
        both = known.union(known.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        upper = (
            both.join(least, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        root = upper.groupBy("high").agg(F.min("low").alias("root"))
        lower = upper.join(root, "high").where(F.col("low") != F.col("root"))
        stars = root.union(lower.select("low", "root")).toDF("high", "low").distinct()
        known = saved(stars, "components")
        before, state = state, _state(known)
    return known.toDF("node", "component").union(
        known.select("low", F.col("low").alias("component")).distinct()
    )
