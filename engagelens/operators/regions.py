"""Combining the main export with regional exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.categories import label
from engagelens.operators.cleaning import MIN_VIEWS
from engagelens.operators.features import enrich_snapshots
from engagelens.operators.history import with_trending_day
from engagelens.operators.reports import top_per_group

# Cleaned columns every export shares, in output order.
SHARED_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "tags",
)


def union_regional_exports(
    main_clean: DataFrame, regional_clean: DataFrame, region_col: str = "region_code"
) -> DataFrame:
    """All cleaned rows of both exports with a ``region`` column (null for the main one).

    Nothing is matched or deduplicated; the union is a concatenation of the two
    scans with no shuffle.
    """
    main = main_clean.select(*SHARED_COLUMNS, F.lit(None).cast("string").alias("region"))
    regional = regional_clean.select(*SHARED_COLUMNS, F.col(region_col).alias("region"))
    return main.unionByName(regional)


def engagement_by_region(union_clean: DataFrame) -> DataFrame:
    """Per region (null for the main export): mean engagement rate, views and rows.

    Rows of the union are floored at 1000 views and enriched first.
    """
    enriched = enrich_snapshots(union_clean)
    return enriched.groupBy("region").agg(
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.try_sum("views").alias("total_views"),
        F.count(F.lit(1)).alias("num_records"),
    )


def top_videos_per_region(union_clean: DataFrame, k: int = 10) -> DataFrame:
    """Per region (null for the main export): the ``k`` videos with the highest views.

    A video's views in a region are the largest of its cleaned rows there, as the
    counters are cumulative; ties go to the smaller video id. Rows are reduced per
    (region, video) first, and the per-region ranking keeps only ``k`` rows per
    region and partition before its shuffle.
    """
    per_video = union_clean.groupBy("region", "video_id").agg(
        F.max("views").alias("max_views"), F.count(F.lit(1)).alias("num_rows")
    )
    ranked = top_per_group(
        per_video, "region", [F.desc("max_views"), F.asc_nulls_last("video_id")], k
    )
    return ranked.select("region", "rank", "video_id", "max_views", "num_rows")


# One row per export, region, video and day: the key, then the columns that decide between rows.
DAILY_KEY = ("export", "region", "video_id", "trending_day")
DAILY_COLUMNS = (
    *DAILY_KEY,
    "views",
    "likes",
    "comment_count",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "dislikes",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "tags",
)


def daily_rows(main_clean: DataFrame, regional_clean: DataFrame) -> DataFrame:
    """All cleaned rows of both exports with their ``export``, ``region`` and ``trending_day``."""
    none = F.lit(None).cast("string")
    main = main_clean.withColumns({"export": F.lit("main"), "region": none})
    regional = regional_clean.withColumns({"export": F.lit("regional"), "region": F.col("region_code")})
    columns = ("trending_date", *DAILY_COLUMNS)
    return with_trending_day(main).select(*columns).unionByName(
        with_trending_day(regional).select(*columns)
    )


def best_per_day(rows: DataFrame) -> DataFrame:
    """One row per export, region, video and trending day.

    Larger views win, then larger likes and comment count, then the smallest value in each
    remaining column in turn, nulls last. The same rows give the same result in any order
    and however often they are merged.
    """
    values = DAILY_COLUMNS[len(DAILY_KEY) :]
    larger = [(-F.col(c)).alias(f"k_{c}") for c in values[:3]]
    smaller = [x for c in values[3:] for x in (F.col(c).isNull().alias(f"n_{c}"), F.col(c))]
    best = F.min(F.struct(*larger, *smaller, *values[:3])).alias("best")
    picked = rows.groupBy(*DAILY_KEY).agg(best)
    return picked.select(*DAILY_KEY, *[F.col(f"best.{c}").alias(c) for c in values])


def trending_cube(union: DataFrame, floor: int = MIN_VIEWS) -> DataFrame:
    """Rows, videos, views and engagement by region, category and month, with all totals.

    ``all_regions``, ``all_categories`` and ``all_months`` mark a dimension that is totalled, which
    tells a total from a group whose value is unknown. Rows are summed per video first, so
    only those sums are repeated for the eight groupings.
    """
    engagement = F.col("likes").cast("decimal(20,0)") + F.col("comment_count")
    per_video = (
        with_trending_day(union)
        .where(F.col("views") >= floor)
        .groupBy(
            "region",
            label("category_id").alias("category_name"),
            F.trunc("trending_day", "month").alias("month"),
            "video_id",
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("views").cast("decimal(20,0)")).alias("views"),
            F.sum(engagement.cast("double") / F.col("views")).alias("rates"),
        )
    )
    return (
        per_video.cube("region", "category_name", "month")
        .agg(
            (F.grouping("region") == 1).alias("all_regions"),
            (F.grouping("category_name") == 1).alias("all_categories"),
            (F.grouping("month") == 1).alias("all_months"),
            F.sum("n").alias("num_rows"),
            F.count_distinct("video_id").alias("num_videos"),
            F.sum("views").cast("decimal(38,0)").alias("total_views"),
            (F.sum("rates") / F.sum("n")).alias("avg_engagement_rate"),
        )
        # Without any row there is no total either.
        .where("num_rows > 0")
    )
