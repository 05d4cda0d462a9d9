"""Per-video history: latest snapshot, daily growth and trending span; channel streaks.

A video fills one row per trending day with cumulative counters. These operators
undo that repetition. All of them aggregate first with partial aggregation, so even
a video holding a large share of the rows is combined on the map side; only the
daily-growth window sorts per video, and by then a video has at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.functions.parsing import engagement, parse_trending_day
from engagelens.operators.cleaning import MIN_VIEWS

LATEST_COLUMNS = (
    "video_id",
    "trending_day",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "num_snapshots",
)


def with_trending_day(df: DataFrame) -> DataFrame:
    """Add ``trending_day``, the trending date read as ``yy.dd.mm`` (null unless real)."""
    return df.withColumn("trending_day", parse_trending_day("trending_date"))


def latest_order_key() -> list:
    """Sort key under which the smallest row is a video's latest snapshot.

    Latest trending day first, then larger views, likes and comment count, then
    title ascending with null last. The remaining columns follow, ascending with
    null last as well, so that the pick is fixed even between rows tied on all of
    these.
    """
    return [
        (-F.unix_date("trending_day")).alias("k_day"),
        (-F.col("views")).alias("k_views"),
        (-F.col("likes")).alias("k_likes"),
        (-F.col("comment_count")).alias("k_comments"),
        F.col("title").isNull().alias("k_title_null"),
        F.col("title").alias("title"),
        F.col("channel_title").isNull().alias("k_channel_null"),
        F.col("channel_title").alias("channel_title"),
        F.col("category_id").alias("category_id"),
        F.col("publish_time").isNull().alias("k_publish_null"),
        F.col("publish_time").alias("publish_time"),
        F.col("dislikes").alias("k_dislikes"),
        F.col("trending_day").alias("trending_day"),
        F.col("views").alias("views"),
        F.col("likes").alias("likes"),
        F.col("dislikes").alias("dislikes"),
        F.col("comment_count").alias("comment_count"),
    ]


def latest_snapshot_per_video(clean: DataFrame) -> DataFrame:
    """One row per video: its latest snapshot and the number of dated snapshots.

    Rows whose trending date does not read as a real date are ignored. The pick is
    ``min`` over a struct sort key, an aggregate that Spark combines partially on
    every input partition before shuffling by video.
    """
    dated = with_trending_day(clean).where(F.col("trending_day").isNotNull())
    picked = dated.groupBy("video_id").agg(
        F.min(F.struct(*latest_order_key())).alias("latest"),
        F.count(F.lit(1)).alias("num_snapshots"),
    )
    return picked.select(
        "video_id",
        *[F.col(f"latest.{c}").alias(c) for c in LATEST_COLUMNS[1:-1]],
        "num_snapshots",
    )


def merge_latest(latest: DataFrame) -> DataFrame:
    """Merge latest-snapshot rows of several batches to one per video, keeping the later snapshot.

    ``num_snapshots`` adds up, so the batches must cover disjoint input rows.
    """
    picked = latest.groupBy("video_id").agg(
        F.min(F.struct(*latest_order_key())).alias("latest"),
        F.sum("num_snapshots").alias("num_snapshots"),
    )
    return picked.select(
        "video_id",
        *[F.col(f"latest.{c}").alias(c) for c in LATEST_COLUMNS[1:-1]],
        "num_snapshots",
    )


def video_daily_growth(clean: DataFrame) -> DataFrame:
    """Day-over-day views and likes gains per video across its dated trending days.

    First one row per (video, day) with the day's largest counters, then each day
    is compared with the same video's latest earlier day: gains may be negative and
    are null on a video's first day.
    """
    daily = (
        with_trending_day(clean)
        .where(F.col("trending_day").isNotNull())
        .groupBy("video_id", "trending_day")
        .agg(F.max("views").alias("views"), F.max("likes").alias("likes"))
    )
    w = Window.partitionBy("video_id").orderBy("trending_day")
    prev_day = F.lag("trending_day").over(w)
    return daily.select(
        "video_id",
        "trending_day",
        "views",
        "likes",
        prev_day.alias("prev_day"),
        (F.col("views") - F.lag("views").over(w)).alias("views_gain"),
        (F.col("likes") - F.lag("likes").over(w)).alias("likes_gain"),
        F.datediff("trending_day", prev_day).alias("days_since_prev"),
    )


def days_trending_per_video(clean: DataFrame) -> DataFrame:
    """Per video: first and last dated day, number of distinct days and of rows.

    Counted in two partial aggregations, (video, day) then video, so distinct days
    need no per-video set.
    """
    per_day = (
        with_trending_day(clean)
        .groupBy("video_id", "trending_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("video_id").agg(
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.count("trending_day").alias("num_days"),
        F.sum("n").alias("num_rows"),
    )


def channel_stats_dedup(clean: DataFrame, floor: int = MIN_VIEWS) -> DataFrame:
    """Channel statistics counting every video once, by its latest snapshot.

    Only videos whose latest snapshot has at least ``floor`` views count.
    """
    latest = latest_snapshot_per_video(clean).where(F.col("views") >= F.lit(floor))
    eng = engagement()
    return latest.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("num_videos"),
        F.try_sum("views").alias("total_views"),
        F.try_sum(eng).alias("total_engagement"),
        F.avg(eng / F.col("views")).alias("avg_engagement_rate"),
    )


def days_to_trend(clean: DataFrame) -> DataFrame:
    """Per video: publish date, first trending day and the days between them.

    The publish date is the earliest readable ``publish_time`` of the video and the
    first trending day its earliest readable trending date; ``days_to_trend`` is
    null when either is missing. Two partial aggregations, no per-video sort.
    """
    dated = with_trending_day(clean)
    per_video = dated.groupBy("video_id").agg(
        F.to_date(F.min("publish_time")).alias("publish_date"),
        F.min("trending_day").alias("first_trending_day"),
    )
    return per_video.withColumn(
        "days_to_trend", F.datediff("first_trending_day", "publish_date")
    )


def channel_trending_streaks(clean: DataFrame) -> DataFrame:
    """Per channel: trending span, days on the list, and its runs of consecutive days.

    A streak is a run of calendar days, each with at least one dated snapshot of the
    channel. Rows are first reduced to distinct (channel, day) pairs by a partial
    aggregation, so a channel holding a large share of the snapshots still brings at
    most one row per calendar day to the per-channel window. Subtracting a day's
    position within its channel from the day gives the same value for every day of
    one run; runs are then counted per channel. ``longest_streak_start`` is the
    earliest start among the channel's longest runs.
    """
    days = (
        with_trending_day(clean)
        .where(F.col("trending_day").isNotNull())
        .select("channel_title", "trending_day")
        .distinct()
    )
    w = Window.partitionBy("channel_title").orderBy("trending_day")
    runs = (
        days.withColumn("run", F.unix_date("trending_day") - F.row_number().over(w))
        .groupBy("channel_title", "run")
        .agg(
            F.min("trending_day").alias("start_day"),
            F.max("trending_day").alias("end_day"),
            F.count(F.lit(1)).alias("length"),
        )
    )
    return runs.groupBy("channel_title").agg(
        F.min("start_day").alias("first_day"),
        F.max("end_day").alias("last_day"),
        F.sum("length").alias("num_days"),
        F.count(F.lit(1)).alias("num_streaks"),
        F.max("length").alias("longest_streak"),
        F.min(F.struct((-F.col("length")).alias("k"), F.col("start_day").alias("d")))
        .getField("d")
        .alias("longest_streak_start"),
    )


def video_peak_growth_day(clean: DataFrame) -> DataFrame:
    """Per video: dated days, and the day its views grew most over its previous day.

    Built on ``video_daily_growth``; a tie goes to the earliest day, and a video with
    a single dated day has no peak (nulls). The per-video pick runs on the window's
    partitioning, one row per calendar day, without another shuffle.
    """
    growth = video_daily_growth(clean)
    gain = F.col("views_gain")
    peak = F.min(
        F.when(
            gain.isNotNull(),
            F.struct((-gain).alias("k"), F.col("trending_day").alias("day")),
        )
    )
    picked = growth.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("num_days"), peak.alias("peak")
    )
    return picked.select(
        "video_id",
        "num_days",
        F.col("peak.day").alias("peak_day"),
        (-F.col("peak.k")).alias("peak_views_gain"),
    )


def retitled_videos(clean: DataFrame) -> DataFrame:
    """Videos shown under more than one title, with their first and latest titles.

    Only dated snapshots with a title count. ``first_title`` is the title of the
    earliest such snapshot and ``last_title`` that of the latest; equal days go to
    the title first in order. Titles are reduced per (video, title) and then per
    video, both partial aggregations, so no video's rows meet in one task.
    """
    per_title = (
        with_trending_day(clean)
        .where(F.col("trending_day").isNotNull() & (F.length("title") > 0))
        .groupBy("video_id", "title")
        .agg(F.min("trending_day").alias("first_day"), F.max("trending_day").alias("last_day"))
    )
    per_video = per_title.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("num_titles"),
        F.min(F.struct("first_day", "title")).getField("title").alias("first_title"),
        F.min(F.struct((-F.unix_date("last_day")).alias("k"), "title"))
        .getField("title")
        .alias("last_title"),
    )
    return per_video.where(F.col("num_titles") >= 2)


def channel_publish_cadence(clean: DataFrame) -> DataFrame:
    """Per channel: distinct publish days of its snapshots and the gaps between them.

    Publish days are the calendar dates of readable ``publish_time`` values. Gaps
    are days between consecutive distinct publish days; the mean and the longest
    are null for a channel with a single publish day. Rows are first reduced to
    distinct (channel, day) pairs, so the per-channel window sees at most one row per
    calendar day however many snapshots a channel has.
    """
    days = (
        clean.where(F.col("publish_time").isNotNull())
        .select("channel_title", F.to_date("publish_time").alias("publish_day"))
        .distinct()
    )
    w = Window.partitionBy("channel_title").orderBy("publish_day")
    gaps = days.withColumn("gap", F.datediff("publish_day", F.lag("publish_day").over(w)))
    return gaps.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("num_publish_days"),
        F.min("publish_day").alias("first_publish_day"),
        F.max("publish_day").alias("last_publish_day"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").alias("longest_gap_days"),
    )
