"""Rating reports over the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: raters, the mean, lowest and highest of their current ratings, and rows.

    A user's current rating of an item is their latest non-null one (by ``rated_at``,
    a null time counting as oldest; the higher value wins a tie), so re-ratings and
    repeated rows count once in the statistics and fully in ``num_ratings``. Both
    steps are partial aggregations, per (user, item) and then per item, so a popular
    item is combined on the map side.
    """
    current = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(
            F.max(F.struct("rated_at", "rating")).getField("rating").alias("rating"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_raters"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.sum("n").alias("num_ratings"),
    )
