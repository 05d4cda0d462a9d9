"""Engagement reports over enriched snapshots.

Each function reads the main export from ``data_dir``, cleans and enriches it, and
returns one report. ``*_SQL`` constants restate the reports in plain SQL.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import approx, correlations, history, reports, timeline
from engagelens.plans.snapshots import clean, enriched
from engagelens.plans.sql import trending_day_sql, with_clean, with_enriched
from engagelens.schema import COUNTERS


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by mean engagement rate, with total views and rows."""
    return reports.top_categories(enriched(spark, data_dir))


TOP_CATEGORIES_SQL = with_enriched(
    """SELECT category_name, avg(engagement_rate) AS avg_engagement_rate,
       CAST(sum(views) AS BIGINT) AS total_views, count(*) AS num_records
FROM enriched GROUP BY category_name
ORDER BY avg_engagement_rate DESC, category_name ASC NULLS LAST"""
)


def best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hours by mean engagement rate."""
    return reports.best_hours(enriched(spark, data_dir))


BEST_HOURS_SQL = with_enriched(
    """SELECT publish_hour, avg(engagement_rate) AS avg_rate
FROM enriched GROUP BY publish_hour
ORDER BY avg_rate DESC, publish_hour ASC NULLS LAST"""
)


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel totals, mean rate and snapshot rows."""
    return reports.channel_stats(enriched(spark, data_dir))


CHANNEL_STATS_SQL = with_enriched(
    """SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(engagement) AS BIGINT) AS total_engagement,
       avg(engagement_rate) AS avg_engagement_rate, count(*) AS num_videos
FROM enriched GROUP BY channel_title"""
)


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 snapshots with most engagement."""
    return reports.top_videos(enriched(spark, data_dir))


TOP_VIDEOS_SQL = with_enriched(
    """SELECT video_id, title, channel_title, views, likes, comment_count, engagement,
       engagement_rate
FROM enriched
ORDER BY engagement DESC, video_id ASC NULLS LAST, title ASC NULLS LAST,
         channel_title ASC NULLS LAST, views ASC NULLS LAST, likes ASC NULLS LAST,
         comment_count ASC NULLS LAST, engagement_rate ASC NULLS LAST
LIMIT 100"""
)


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 channels with most total engagement."""
    return reports.top_channels(enriched(spark, data_dir))


TOP_CHANNELS_SQL = with_enriched(
    """SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(engagement) AS BIGINT) AS total_engagement,
       avg(engagement_rate) AS avg_engagement_rate, count(*) AS num_videos
FROM enriched GROUP BY channel_title
ORDER BY total_engagement DESC, channel_title ASC NULLS LAST
LIMIT 50"""
)


def publish_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate, views and rows per publish weekday."""
    return reports.publish_day_report(enriched(spark, data_dir))


PUBLISH_DAY_REPORT_SQL = with_enriched(
    """SELECT publish_day, avg(engagement_rate) AS avg_engagement_rate,
       CAST(sum(views) AS BIGINT) AS total_views, count(*) AS num_records
FROM enriched GROUP BY publish_day"""
)


def engagement_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and rows per pair of comments/ratings-disabled flag texts."""
    return reports.engagement_by_flags(enriched(spark, data_dir))


ENGAGEMENT_BY_FLAGS_SQL = with_enriched(
    """SELECT comments_disabled, ratings_disabled,
       avg(engagement_rate) AS avg_engagement_rate, count(*) AS num_records
FROM enriched GROUP BY comments_disabled, ratings_disabled"""
)


def category_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and rows per category and publish hour."""
    return reports.category_hour_matrix(enriched(spark, data_dir))


CATEGORY_HOUR_MATRIX_SQL = with_enriched(
    """SELECT category_name, publish_hour, avg(engagement_rate) AS avg_engagement_rate,
       count(*) AS num_records
FROM enriched GROUP BY category_name, publish_hour"""
)


def channel_rank_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 channels with most engagement within every category."""
    return reports.channel_rank_per_category(enriched(spark, data_dir))


CHANNEL_RANK_PER_CATEGORY_SQL = with_enriched(
    """SELECT category_name, rank, channel_title, total_engagement, num_rows FROM (
  SELECT category_name, channel_title, total_engagement, num_rows,
         CAST(row_number() OVER (PARTITION BY category_name
              ORDER BY total_engagement DESC, channel_title ASC NULLS LAST) AS INTEGER)
             AS rank
  FROM (SELECT category_name, channel_title,
               CAST(sum(engagement) AS BIGINT) AS total_engagement, count(*) AS num_rows
        FROM enriched GROUP BY category_name, channel_title)
) WHERE rank <= 10"""
)


def engagement_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the engagement rate per category."""
    return approx.engagement_rate_quantiles(enriched(spark, data_dir))


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct videos per channel over all cleaned rows."""
    return approx.approx_distinct_videos_per_channel(clean(spark, data_dir))


def latest_snapshot_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's latest dated snapshot and its number of dated snapshots."""
    return history.latest_snapshot_per_video(clean(spark, data_dir))


LATEST_SNAPSHOT_PER_VIDEO_SQL = with_clean(
    f"""SELECT video_id, trending_day, title, channel_title, category_id, publish_time,
       views, likes, dislikes, comment_count, num_snapshots FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY trending_day DESC,
           views DESC, likes DESC, comment_count DESC, title ASC NULLS LAST,
           channel_title ASC NULLS LAST, category_id ASC NULLS LAST,
           publish_time ASC NULLS LAST, dislikes ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY video_id) AS num_snapshots
  FROM (SELECT *, {trending_day_sql()} AS trending_day FROM clean)
  WHERE trending_day IS NOT NULL
) WHERE rn = 1"""
)


def counter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each pair of counters over the latest snapshots with 1000 views or more."""
    latest = history.latest_snapshot_per_video(clean(spark, data_dir))
    return correlations.correlations(latest.where("views >= 1000"), list(COUNTERS))


def _correlation_sql(a: str, b: str) -> str:
    varies = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return f"""SELECT '{a}' AS counter_a, '{b}' AS counter_b, count(*) AS num_videos,
       CASE WHEN {varies} THEN corr({a}, {b}) END AS pearson,
       CASE WHEN {varies} THEN corr({a}_rank, {b}_rank) END AS spearman FROM ranked"""


_RANKS_SQL = ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}_rank" for c in COUNTERS
)

COUNTER_CORRELATIONS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_PER_VIDEO_SQL}),
ranked AS (SELECT *, {_RANKS_SQL} FROM latest WHERE views >= 1000)
{" UNION ALL ".join(_correlation_sql(a, b) for a, b in combinations(COUNTERS, 2))}
"""


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day views and likes gains of every video."""
    return history.video_daily_growth(clean(spark, data_dir))


VIDEO_DAILY_GROWTH_SQL = with_clean(
    f"""SELECT video_id, trending_day, views, likes, prev_day,
       views - prev_views AS views_gain, likes - prev_likes AS likes_gain,
       CAST(trending_day - prev_day AS INTEGER) AS days_since_prev FROM (
  SELECT *, lag(trending_day) OVER w AS prev_day, lag(views) OVER w AS prev_views,
         lag(likes) OVER w AS prev_likes
  FROM (SELECT video_id, trending_day, max(views) AS views, max(likes) AS likes
        FROM (SELECT *, {trending_day_sql()} AS trending_day FROM clean)
        WHERE trending_day IS NOT NULL GROUP BY video_id, trending_day)
  WINDOW w AS (PARTITION BY video_id ORDER BY trending_day)
)"""
)


def days_trending_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trending day, distinct days and rows of every video."""
    return history.days_trending_per_video(clean(spark, data_dir))


DAYS_TRENDING_PER_VIDEO_SQL = with_clean(
    f"""SELECT video_id, min(trending_day) AS first_day, max(trending_day) AS last_day,
       count(DISTINCT trending_day) AS num_days, count(*) AS num_rows
FROM (SELECT *, {trending_day_sql()} AS trending_day FROM clean)
GROUP BY video_id"""
)


def channel_stats_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel statistics counting each video once, by its latest snapshot."""
    return history.channel_stats_dedup(clean(spark, data_dir))


CHANNEL_STATS_DEDUP_SQL = (
    f"WITH latest AS ({LATEST_SNAPSHOT_PER_VIDEO_SQL})\n"
    """SELECT channel_title, count(*) AS num_videos, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(likes + comment_count) AS BIGINT) AS total_engagement,
       avg((likes + comment_count) / views) AS avg_engagement_rate
FROM latest WHERE views >= 1000 GROUP BY channel_title"""
)


def category_share_of_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the views of every trending day."""
    dated = history.with_trending_day(enriched(spark, data_dir))
    return reports.category_share_of_views(dated)


CATEGORY_SHARE_OF_VIEWS_SQL = with_enriched(
    f"""SELECT trending_day, category_name, views,
       CASE WHEN sum(views) OVER (PARTITION BY trending_day) > 0
            THEN views / sum(views) OVER (PARTITION BY trending_day) END AS share
FROM (SELECT {trending_day_sql()} AS trending_day, category_name,
             CAST(sum(views) AS BIGINT) AS views
      FROM enriched GROUP BY 1, 2)"""
)


def days_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from publishing to first trending, per video."""
    return history.days_to_trend(clean(spark, data_dir))


DAYS_TO_TREND_SQL = with_clean(
    f"""SELECT video_id, publish_date, first_trending_day,
       CAST(first_trending_day - publish_date AS INTEGER) AS days_to_trend FROM (
  SELECT video_id, CAST(min(publish_time) AS DATE) AS publish_date,
         min({trending_day_sql()}) AS first_trending_day
  FROM clean GROUP BY video_id
)"""
)


def channel_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending span, days on the list and runs of consecutive days, per channel."""
    return history.channel_trending_streaks(clean(spark, data_dir))


CHANNEL_TRENDING_STREAKS_SQL = with_clean(
    f"""SELECT channel_title, min(start_day) AS first_day, max(end_day) AS last_day,
       CAST(sum(length) AS BIGINT) AS num_days, count(*) AS num_streaks,
       max(length) AS longest_streak,
       min(start_day) FILTER (WHERE length = longest) AS longest_streak_start
FROM (
  SELECT *, max(length) OVER (PARTITION BY channel_title) AS longest FROM (
    SELECT channel_title, min(trending_day) AS start_day, max(trending_day) AS end_day,
           count(*) AS length
    FROM (
      SELECT channel_title, trending_day,
             trending_day - CAST(row_number() OVER (PARTITION BY channel_title
                                 ORDER BY trending_day) AS INTEGER) AS run
      FROM (SELECT DISTINCT channel_title, {trending_day_sql()} AS trending_day FROM clean)
      WHERE trending_day IS NOT NULL
    ) GROUP BY channel_title, run
  )
) GROUP BY channel_title"""
)


def like_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes and the likes' share of both, per category."""
    return reports.like_share_by_category(enriched(spark, data_dir))


LIKE_SHARE_BY_CATEGORY_SQL = with_enriched(
    """SELECT category_name, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(dislikes) AS BIGINT) AS dislikes,
       CASE WHEN sum(likes) + sum(dislikes) > 0
            THEN sum(likes) / (sum(likes) + sum(dislikes)) END AS like_share,
       count(*) AS num_records
FROM enriched GROUP BY category_name"""
)


def channel_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories per channel and the one holding most of its enriched snapshots."""
    return reports.channel_main_category(enriched(spark, data_dir))


CHANNEL_MAIN_CATEGORY_SQL = with_enriched(
    """SELECT channel_title, count(*) AS num_categories,
       arg_min(category_name, (-n, category_name)) AS main_category,
       max(n) AS main_category_records, CAST(sum(n) AS BIGINT) AS num_records
FROM (SELECT channel_title, category_name, count(*) AS n
      FROM enriched GROUP BY channel_title, category_name)
GROUP BY channel_title"""
)


def video_peak_growth_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's dated days and the day of its largest views gain."""
    return history.video_peak_growth_day(clean(spark, data_dir))


VIDEO_PEAK_GROWTH_DAY_SQL = (
    f"WITH growth AS ({VIDEO_DAILY_GROWTH_SQL})\n"
    """SELECT video_id, count(*) AS num_days,
       min(trending_day) FILTER (WHERE views_gain = best) AS peak_day,
       max(best) AS peak_views_gain
FROM (SELECT *, max(views_gain) OVER (PARTITION BY video_id) AS best FROM growth)
GROUP BY video_id"""
)


def retitled_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos shown under several titles, with their first and latest titles."""
    return history.retitled_videos(clean(spark, data_dir))


RETITLED_VIDEOS_SQL = with_clean(
    f"""SELECT video_id, count(*) AS num_titles,
       arg_min(title, (first_day, title)) AS first_title,
       arg_min(title, (-date_diff('day', DATE '1970-01-01', last_day), title)) AS last_title
FROM (SELECT video_id, title, min(trending_day) AS first_day, max(trending_day) AS last_day
      FROM (SELECT *, {trending_day_sql()} AS trending_day FROM clean)
      WHERE trending_day IS NOT NULL AND length(title) > 0
      GROUP BY video_id, title)
GROUP BY video_id HAVING count(*) >= 2"""
)


def weekly_category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, views and mean engagement rate per trending week and category."""
    dated = history.with_trending_day(enriched(spark, data_dir))
    return reports.weekly_category_engagement(dated)


WEEKLY_CATEGORY_ENGAGEMENT_SQL = with_enriched(
    f"""SELECT CAST(date_trunc('week', {trending_day_sql()}) AS DATE) AS week_start,
       category_name, count(*) AS num_records, CAST(sum(views) AS BIGINT) AS total_views,
       avg(engagement_rate) AS avg_engagement_rate
FROM enriched GROUP BY 1, 2"""
)


def engagement_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean engagement rate and mean views per title length group of 10 characters."""
    return reports.engagement_by_title_length(enriched(spark, data_dir))


ENGAGEMENT_BY_TITLE_LENGTH_SQL = with_enriched(
    """SELECT CASE WHEN title IS NOT NULL
            THEN CAST(least(floor(length(title) / 10) * 10, 100) AS INTEGER) END
           AS title_length,
       count(*) AS num_records, avg(engagement_rate) AS avg_engagement_rate,
       avg(views) AS avg_views
FROM enriched GROUP BY 1"""
)


def channel_publish_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct publish days per channel and the mean and longest gaps between them."""
    return history.channel_publish_cadence(clean(spark, data_dir))


CHANNEL_PUBLISH_CADENCE_SQL = with_clean(
    """SELECT channel_title, count(*) AS num_publish_days,
       min(publish_day) AS first_publish_day, max(publish_day) AS last_publish_day,
       avg(gap) AS avg_gap_days, max(gap) AS longest_gap_days
FROM (
  SELECT channel_title, publish_day,
         CAST(publish_day - lag(publish_day) OVER (PARTITION BY channel_title
              ORDER BY publish_day) AS INTEGER) AS gap
  FROM (SELECT DISTINCT channel_title, CAST(publish_time AS DATE) AS publish_day
        FROM clean WHERE publish_time IS NOT NULL)
) GROUP BY channel_title"""
)


# Each video's state on each dated day: of several rows, the one that counts as the latest.
DAILY_STATES_SQL = with_clean(
    f"""SELECT * FROM (SELECT *, {trending_day_sql()} AS trending_day FROM clean)
WHERE trending_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, trending_day ORDER BY views DESC, likes DESC,
  comment_count DESC, title ASC NULLS LAST, channel_title ASC NULLS LAST,
  category_id ASC NULLS LAST, publish_time ASC NULLS LAST, dislikes ASC NULLS LAST) = 1"""
)


def video_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each video carried which title, channel name and category."""
    return timeline.video_history(clean(spark, data_dir))


VIDEO_HISTORY_SQL = f"""
WITH marked AS (
  SELECT video_id, trending_day, title, channel_title, category_id,
         CASE WHEN row_number() OVER w = 1
                OR title IS DISTINCT FROM lag(title) OVER w
                OR channel_title IS DISTINCT FROM lag(channel_title) OVER w
                OR category_id IS DISTINCT FROM lag(category_id) OVER w THEN 1 ELSE 0 END AS opens
  FROM ({DAILY_STATES_SQL}) WINDOW w AS (PARTITION BY video_id ORDER BY trending_day)
),
numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY video_id ORDER BY trending_day) AS INTEGER) AS version
  FROM marked
)
SELECT video_id, version, first(title) AS title, first(channel_title) AS channel_title,
       first(category_id) AS category_id, min(trending_day) AS valid_from,
       CAST(lead(min(trending_day)) OVER (PARTITION BY video_id ORDER BY version)
            - INTERVAL 1 DAY AS DATE) AS valid_to,
       count(*) AS num_days
FROM numbered GROUP BY video_id, version
"""
