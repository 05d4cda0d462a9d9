"""Queries that bring in the regional export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import cleaning, joins, regions
from engagelens.plans.snapshots import clean, raw_snapshots
from engagelens.plans.sql import (
    CLEAN_SNAPSHOTS_SQL,
    category_name_sql,
    count_sql,
    publish_time_sql,
    trending_day_sql,
)
from engagelens.sources.tables import read_table

REGIONAL = "regional_snapshots"


def raw_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional export as delivered: every column text."""
    return read_table(spark, data_dir, REGIONAL)


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional export cleaned and widened to the cleaned snapshot shape."""
    return cleaning.clean_snapshots(raw_regional(spark, data_dir))


CLEAN_REGIONAL_SQL = f"""
SELECT video_id, trending_date, title, channel_title,
       {count_sql('category_id', 'INTEGER')} AS category_id,
       {publish_time_sql()} AS publish_time,
       {count_sql('views')} AS views, {count_sql('likes')} AS likes,
       {count_sql('dislikes')} AS dislikes, {count_sql('comment_count')} AS comment_count,
       COALESCE(comments_disabled, 'False') AS comments_disabled, tags, region_code,
       'False' AS ratings_disabled, 'False' AS video_error_or_removed
FROM regional_snapshots
"""

ENSURE_COLUMNS_SQL = CLEAN_REGIONAL_SQL


def union_regional_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of both exports with their region (null for the main export)."""
    return regions.union_regional_exports(
        clean(spark, data_dir), ensure_columns(spark, data_dir)
    )


_SHARED = (
    "video_id, trending_date, title, channel_title, category_id, publish_time, views, "
    "likes, dislikes, comment_count, comments_disabled, ratings_disabled, "
    "video_error_or_removed, tags"
)

UNION_REGIONAL_EXPORTS_SQL = f"""
SELECT {_SHARED}, CAST(NULL AS VARCHAR) AS region FROM ({CLEAN_SNAPSHOTS_SQL})
UNION ALL
SELECT {_SHARED}, region_code AS region FROM ({CLEAN_REGIONAL_SQL})
"""


def cross_region_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos in both exports with their row counts in each."""
    return joins.cross_region_videos(raw_snapshots(spark, data_dir), raw_regional(spark, data_dir))


CROSS_REGION_VIDEOS_SQL = """
SELECT m.video_id, m.rows_main, r.rows_regional
FROM (SELECT video_id, count(*) AS rows_main FROM video_snapshots GROUP BY video_id) m
JOIN (SELECT video_id, count(*) AS rows_regional FROM regional_snapshots GROUP BY video_id) r
  ON m.video_id = r.video_id
"""


def videos_missing_from_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos of the main export absent from the regional export, with their rows."""
    return joins.videos_missing_from_region(
        raw_snapshots(spark, data_dir), raw_regional(spark, data_dir)
    )


VIDEOS_MISSING_FROM_REGION_SQL = """
SELECT video_id, count(*) AS num_rows FROM video_snapshots
WHERE video_id NOT IN (SELECT video_id FROM regional_snapshots WHERE video_id IS NOT NULL)
GROUP BY video_id
"""


def engagement_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement rate, views and rows per region over both exports."""
    return regions.engagement_by_region(union_regional_exports(spark, data_dir))


ENGAGEMENT_BY_REGION_SQL = f"""
SELECT region, avg(CASE WHEN views > 0 THEN (likes + comment_count) / views ELSE 0.0 END)
           AS avg_engagement_rate,
       CAST(sum(views) AS BIGINT) AS total_views, count(*) AS num_records
FROM ({UNION_REGIONAL_EXPORTS_SQL}) WHERE views >= 1000 GROUP BY region
"""


def top_videos_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 videos with the highest views in every region, the main export included."""
    return regions.top_videos_per_region(union_regional_exports(spark, data_dir))


TOP_VIDEOS_PER_REGION_SQL = f"""
SELECT region, rank, video_id, max_views, num_rows FROM (
  SELECT region, video_id, max_views, num_rows,
         CAST(row_number() OVER (PARTITION BY region
              ORDER BY max_views DESC, video_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT region, video_id, max(views) AS max_views, count(*) AS num_rows
        FROM ({UNION_REGIONAL_EXPORTS_SQL}) GROUP BY region, video_id)
) WHERE rank <= 10
"""


def trending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, videos, views and engagement by region, category and month, with all totals."""
    return regions.trending_cube(union_regional_exports(spark, data_dir))


TRENDING_CUBE_SQL = f"""
SELECT region, category_name, month, grouping(region) = 1 AS all_regions,
       grouping(category_name) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       count(*) AS num_rows, count(DISTINCT video_id) AS num_videos,
       CAST(sum(CAST(views AS HUGEINT)) AS DECIMAL(38, 0)) AS total_views,
       avg((CAST(likes AS HUGEINT) + comment_count) / views) AS avg_engagement_rate
FROM (SELECT *, {category_name_sql()} AS category_name,
             CAST(date_trunc('month', {trending_day_sql()}) AS DATE) AS month
      FROM ({UNION_REGIONAL_EXPORTS_SQL}) WHERE views >= 1000)
GROUP BY CUBE (region, category_name, month) HAVING count(*) > 0
"""
