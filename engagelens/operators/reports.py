"""Ranked engagement reports over enriched snapshots.

Every report is a ``groupBy`` with built-in aggregates, which Spark runs as a
partial aggregation before the shuffle and a final one after it, so a hot channel or
category is combined on the map side and never lands whole in one task. Averages
are means of per-row rates, not ratios of sums. Counts and sums add up every daily
snapshot, as the rows are snapshots, not videos. A sum beyond bigint is null; it does
not end the job.

Rankings break ties by their group key (ascending, nulls last) so a top-k holds the
same rows under any partitioning. A ``limit`` right after ``orderBy`` runs as a
per-partition top-k (``TakeOrderedAndProject``), not a full sort; per-group top-k
uses ``row_number`` with a rank filter, which Spark also limits per partition before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _mean_rate(col: str = "engagement_rate", name: str = "avg_engagement_rate"):
    return F.avg(col).alias(name)


def ranked(df: DataFrame, by: str, ties=()) -> DataFrame:
    """``df`` sorted by ``by`` descending, ties by ``ties`` ascending with nulls last."""
    return df.orderBy(F.desc(by), *[F.asc_nulls_last(t) for t in ties])


def category_ranking() -> list:
    """Report order of the category report: highest mean rate first, ties by name."""
    return [F.desc("avg_engagement_rate"), F.asc_nulls_last("category_name")]


def top_categories(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Per category: mean engagement rate, total views and rows; highest rate first."""
    agg = enriched.groupBy("category_name").agg(
        _mean_rate(),
        F.try_sum("views").alias("total_views"),
        F.count(F.lit(1)).alias("num_records"),
    )
    return agg.orderBy(*category_ranking()) if ordered else agg


def hour_ranking() -> list:
    """Report order of the hour report: highest mean rate first, ties by hour."""
    return [F.desc("avg_rate"), F.asc_nulls_last("publish_hour")]


def best_hours(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Per publish hour (null hours form one group): mean rate; highest first."""
    agg = enriched.groupBy("publish_hour").agg(_mean_rate(name="avg_rate"))
    return agg.orderBy(*hour_ranking()) if ordered else agg


def channel_stats(enriched: DataFrame) -> DataFrame:
    """Per channel: total views and engagement, mean rate and snapshot rows.

    ``num_videos`` counts snapshot rows, not distinct videos, and the totals add up
    the cumulative counters of every daily snapshot.
    """
    return enriched.groupBy("channel_title").agg(
        F.try_sum("views").alias("total_views"),
        F.try_sum("engagement").alias("total_engagement"),
        _mean_rate(),
        F.count(F.lit(1)).alias("num_videos"),
    )


TOP_VIDEO_COLUMNS = (
    "video_id",
    "title",
    "channel_title",
    "views",
    "likes",
    "comment_count",
    "engagement",
    "engagement_rate",
)


def top_videos(enriched: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` snapshots with most engagement; ties by the other columns ascending.

    A video may fill several rows, one per snapshot.
    """
    ties = [F.asc_nulls_last(c) for c in TOP_VIDEO_COLUMNS if c != "engagement"]
    return (
        enriched.select(*TOP_VIDEO_COLUMNS)
        .orderBy(F.desc("engagement"), *ties)
        .limit(k)
    )


def top_channels(enriched: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` channels of ``channel_stats`` with most total engagement."""
    return (
        channel_stats(enriched)
        .orderBy(F.desc("total_engagement"), F.asc_nulls_last("channel_title"))
        .limit(k)
    )


def publish_day_report(enriched: DataFrame) -> DataFrame:
    """Per publish weekday (null one group): mean rate, total views and rows."""
    return enriched.groupBy("publish_day").agg(
        _mean_rate(),
        F.try_sum("views").alias("total_views"),
        F.count(F.lit(1)).alias("num_records"),
    )


def engagement_by_flags(enriched: DataFrame) -> DataFrame:
    """Per (comments_disabled, ratings_disabled) flag texts: mean rate and rows."""
    return enriched.groupBy("comments_disabled", "ratings_disabled").agg(
        _mean_rate(), F.count(F.lit(1)).alias("num_records")
    )


def category_hour_matrix(enriched: DataFrame) -> DataFrame:
    """Per (category, publish hour) that occurs: mean rate and rows."""
    return enriched.groupBy("category_name", "publish_hour").agg(
        _mean_rate(), F.count(F.lit(1)).alias("num_records")
    )


def top_per_group(
    df: DataFrame, group: str, order: list, k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every ``group`` by ``order``, numbered 1..k in ``rank``.

    ``order`` must end in a unique tie-breaker so ranks are fixed. Spark applies the
    rank filter per partition before the shuffle (``WindowGroupLimit``), so only
    ``k`` rows per group and partition move.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def channel_rank_per_category(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Within every category, the ``k`` channels with most total engagement."""
    per_channel = enriched.groupBy("category_name", "channel_title").agg(
        F.try_sum("engagement").alias("total_engagement"),
        F.count(F.lit(1)).alias("num_rows"),
    )
    ranked = top_per_group(
        per_channel,
        "category_name",
        [F.desc("total_engagement"), F.asc_nulls_last("channel_title")],
        k,
    )
    return ranked.select(
        "category_name", "rank", "channel_title", "total_engagement", "num_rows"
    )


def category_share_of_views(enriched_dated: DataFrame) -> DataFrame:
    """Per trending day and category: views and the category's share of the day's views.

    ``enriched_dated`` carries ``trending_day``; rows without one form their own day.
    The share is a window over one day's categories, which is at most a few dozen
    rows, after the views are summed with partial aggregation.
    """
    per_category = enriched_dated.groupBy("trending_day", "category_name").agg(
        F.try_sum("views").alias("views")
    )
    day_total = F.try_sum("views").over(Window.partitionBy("trending_day"))
    return per_category.select(
        "trending_day",
        "category_name",
        "views",
        F.when(day_total > 0, F.col("views") / day_total).alias("share"),
    )


def like_share_by_category(enriched: DataFrame) -> DataFrame:
    """Per category: summed likes and dislikes and the likes' share of the two.

    The engagement rate leaves dislikes out; this report sets them against likes.
    ``like_share`` is likes over likes plus dislikes of the category's snapshots,
    null when both sums are zero. One partial aggregation.
    """
    sums = enriched.groupBy("category_name").agg(
        F.try_sum("likes").alias("likes"),
        F.try_sum("dislikes").alias("dislikes"),
        F.count(F.lit(1)).alias("num_records"),
    )
    votes = F.try_add("likes", "dislikes")
    return sums.select(
        "category_name",
        "likes",
        "dislikes",
        F.when(votes > 0, F.col("likes") / votes).alias("like_share"),
        "num_records",
    )


def channel_main_category(enriched: DataFrame) -> DataFrame:
    """Per channel: categories it posts in and the one holding most of its snapshots.

    Ties between categories with equally many rows go to the name first in order.
    Rows are counted per (channel, category) with partial aggregation first, so the
    pick per channel compares one row per category, however many snapshots a
    channel has.
    """
    per_category = enriched.groupBy("channel_title", "category_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    picked = per_category.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("num_categories"),
        F.sum("n").alias("num_records"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("category_name").alias("name"))).alias(
            "main"
        ),
    )
    return picked.select(
        "channel_title",
        "num_categories",
        F.col("main.name").alias("main_category"),
        (-F.col("main.k")).alias("main_category_records"),
        "num_records",
    )


def weekly_category_engagement(enriched_dated: DataFrame) -> DataFrame:
    """Per week of the trending day (starting Monday) and category: rows, views, mean rate.

    ``enriched_dated`` carries ``trending_day``; rows without one form the null week.
    One partial aggregation; the result has one row per week and category.
    """
    week = F.to_date(F.date_trunc("week", F.col("trending_day")))
    return enriched_dated.groupBy(week.alias("week_start"), "category_name").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.try_sum("views").alias("total_views"),
        _mean_rate(),
    )


# Title lengths are grouped in steps of this many characters, the last group open-ended.
TITLE_LENGTH_STEP = 10
TITLE_LENGTH_LAST = 100


def engagement_by_title_length(
    enriched: DataFrame, step: int = TITLE_LENGTH_STEP, last: int = TITLE_LENGTH_LAST
) -> DataFrame:
    """Per title length group: rows, mean engagement rate and mean views.

    ``title_length`` is the lower end of the group: length in characters rounded
    down to a multiple of ``step``, with every length from ``last`` up in one group;
    a null title forms the null group. One partial aggregation.
    """
    length = F.length("title")
    # ``least`` skips nulls, so a null title is kept null explicitly.
    group = F.when(
        length.isNotNull(),
        F.least(F.floor(length / F.lit(step)) * F.lit(step), F.lit(last)).cast("int"),
    )
    return enriched.groupBy(group.alias("title_length")).agg(
        F.count(F.lit(1)).alias("num_records"),
        _mean_rate(),
        F.avg("views").alias("avg_views"),
    )
