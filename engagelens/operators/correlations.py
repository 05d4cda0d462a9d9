"""How columns of non-negative numbers move together, by value and by rank."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.operators.materialize import checkpoint

#: Values within about a thousandth of each other are ranked in one task.
STEPS = 1000


def mean_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, rank) for every distinct value of ``columns``; equal values share their mean rank.

    Values are cut into ranges of equal ratio, which do not depend on the data. Ranks
    are counted within each range and moved up by the sizes of the ranges below. Only those
    sizes, at most 44,000 a column, are added up in one task.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    sizes = df.select(cells.alias("cell")).groupBy("cell.column", "cell.value").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("range", F.floor(F.log1p("value") * STEPS))
    below = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("column", "range").agg(F.sum("n").alias("total"))
    ranges = ranges.select("column", "range", F.coalesce(F.sum("total").over(below), F.lit(0)).alias("below"))
    last = F.col("below") + F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    ranked = sizes.join(ranges, ["column", "range"])
    return ranked.select("column", "value", (last - (F.col("n") - 1) / 2).alias("rank"))


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of every pair of ``columns`` (non-negative, no nulls).

    Both are null if a column has the same value in all rows or there are fewer than two.
    """
    df = checkpoint(df.select(*columns))
    ranks = checkpoint(mean_ranks(df, columns))
    for c in columns:
        own = ranks.where(F.col("column") == c).select(F.col("value").alias(c), F.col("rank").alias(f"{c}_rank"))
        df = df.join(own, c)
    names = [*columns, *[f"{c}_rank" for c in columns]]
    pairs = list(combinations(columns, 2))
    both = pairs + [(f"{a}_rank", f"{b}_rank") for a, b in pairs]
    sums = df.agg(
        F.count("*").alias("num_videos"),
        *[F.stddev_pop(c).alias(c) for c in names],
        *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in columns],
        *[F.covar_pop(a, b).alias(f"{a}-{b}") for a, b in both],
    )

    def strength(a: str, b: str):
        value = F.try_divide(F.col(f"`{a}-{b}`"), F.col(a) * F.col(b))
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))

    rows = [
        F.struct(
            F.lit(a).alias("counter_a"),
            F.lit(b).alias("counter_b"),
            "num_videos",
            F.when(F.col(f"{a}_varies") & F.col(f"{b}_varies"), strength(a, b)).alias("pearson"),
            F.when(
                F.col(f"{a}_varies") & F.col(f"{b}_varies"), strength(f"{a}_rank", f"{b}_rank")
            ).alias("spearman"),
        )
        for a, b in pairs
    ]
    return sums.select(F.inline(F.array(*rows)))
