"""Aggregates whose answer may be approximate: quantiles and distinct counts per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def engagement_rate_quantiles(
    enriched: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per category: rows and approximate p50, p90 and p99 of the engagement rate.

    ``accuracy`` bounds the rank error at ``n / accuracy`` rows. Spark merges the
    quantile summaries of all partitions, so a category of any size takes bounded memory.
    """
    q = F.percentile_approx("engagement_rate", list(QUANTILES), accuracy)
    return (
        enriched.groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("num_records"), q.alias("q"))
        .select(
            "category_name",
            "num_records",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_videos_per_channel(clean: DataFrame) -> DataFrame:
    """Per channel: rows and distinct videos.

    Most channels have few videos, where a sketch per channel and partition is far
    larger than the videos themselves. Counting per (channel, video) and then per
    channel moves less, spreads a large channel over many tasks, and is exact.
    """
    videos = clean.groupBy("channel_title", "video_id").agg(F.count(F.lit(1)).alias("n"))
    return videos.groupBy("channel_title").agg(
        F.sum("n").alias("num_rows"), F.count("video_id").alias("approx_videos")
    )
