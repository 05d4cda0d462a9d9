"""Snapshot queries: cleaning, typing, row filters, derived columns and counts.

Every function takes a session and the folder holding the tables and returns a lazy
DataFrame. Each ``*_SQL`` constant restates the query in plain SQL over the raw
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions.parsing import (
    fill_flag,
    parse_category,
    parse_count,
    parse_publish_time,
)
from engagelens.operators import cleaning, features, joins, quality
from engagelens.plans.sql import (
    CATEGORY_NAME_SQL,
    CLEAN_SNAPSHOTS_SQL,
    ENRICHED_SNAPSHOTS_SQL,
    count_sql,
    publish_time_sql,
    with_clean,
)
from engagelens.schema import COUNTERS, FLAGS
from engagelens.sources.tables import read_table

SNAPSHOTS = "video_snapshots"


def raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main export as delivered: every column text."""
    return read_table(spark, data_dir, SNAPSHOTS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshots: typed counters, category and publish time; flags filled."""
    return cleaning.clean_snapshots(raw_snapshots(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshots with at least 1000 views plus engagement and calendar columns."""
    return features.enrich_snapshots(clean(spark, data_dir))


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and default the raw export, one row per row."""
    return clean(spark, data_dir)


CLEAN_SNAPSHOTS_QUERY_SQL = CLEAN_SNAPSHOTS_SQL


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four counters of every raw row as bigint counts."""
    raw = raw_snapshots(spark, data_dir)
    return raw.select("video_id", "trending_date", *[parse_count(c).alias(c) for c in COUNTERS])


PARSE_COUNTS_SQL = f"""
SELECT video_id, trending_date,
       {count_sql('views')} AS views, {count_sql('likes')} AS likes,
       {count_sql('dislikes')} AS dislikes, {count_sql('comment_count')} AS comment_count
FROM video_snapshots
"""


def parse_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw category text of every row beside its int category id."""
    raw = raw_snapshots(spark, data_dir)
    return raw.select(
        "video_id",
        F.col("category_id").alias("category_raw"),
        parse_category("category_id").alias("category_id"),
    )


PARSE_CATEGORY_SQL = f"""
SELECT video_id, category_id AS category_raw,
       {count_sql('category_id', 'INTEGER')} AS category_id
FROM video_snapshots
"""


def parse_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw publish-time text of every row beside its zone-free timestamp."""
    raw = raw_snapshots(spark, data_dir)
    return raw.select(
        "video_id",
        F.col("publish_time").alias("publish_raw"),
        parse_publish_time("publish_time").alias("publish_time"),
    )


PARSE_PUBLISH_TIME_SQL = f"""
SELECT video_id, publish_time AS publish_raw, {publish_time_sql()} AS publish_time
FROM video_snapshots
"""


def filled_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three status flags of every row with null replaced by 'False'."""
    raw = raw_snapshots(spark, data_dir)
    return raw.select("video_id", *[fill_flag(c).alias(c) for c in FLAGS])


FILL_FLAGS_SQL = """
SELECT video_id,
       COALESCE(comments_disabled, 'False') AS comments_disabled,
       COALESCE(ratings_disabled, 'False') AS ratings_disabled,
       COALESCE(video_error_or_removed, 'False') AS video_error_or_removed
FROM video_snapshots
"""


def min_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with at least 1000 views."""
    return cleaning.min_views(clean(spark, data_dir))


MIN_VIEWS_SQL = with_clean("SELECT * FROM clean WHERE views >= 1000")


def titled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a title that is neither null nor empty."""
    return cleaning.titled_rows(raw_snapshots(spark, data_dir))


TITLED_ROWS_SQL = "SELECT * FROM video_snapshots WHERE length(title) > 0"


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement and engagement rate of every cleaned row, no view floor."""
    df = features.engagement_metrics(clean(spark, data_dir))
    return df.select(
        "video_id",
        "trending_date",
        "views",
        "likes",
        "comment_count",
        "engagement",
        "engagement_rate",
    )


ENGAGEMENT_METRICS_SQL = with_clean(
    """SELECT video_id, trending_date, views, likes, comment_count,
       likes + comment_count AS engagement,
       CASE WHEN views > 0 THEN (likes + comment_count) / views ELSE 0.0 END
           AS engagement_rate
FROM clean"""
)


def publish_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hour and weekday of every cleaned row."""
    df = features.publish_calendar(clean(spark, data_dir))
    return df.select("video_id", "publish_time", "publish_hour", "publish_day")


PUBLISH_CALENDAR_SQL = with_clean(
    """SELECT video_id, publish_time, CAST(hour(publish_time) AS INTEGER) AS publish_hour,
       strftime(publish_time, '%a') AS publish_day
FROM clean"""
)


def category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category ids of the cleaned rows."""
    return clean(spark, data_dir).select("category_id").distinct()


CATEGORY_IDS_SQL = with_clean("SELECT DISTINCT category_id FROM clean")


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned category id with its name from the fixed map."""
    ids = clean(spark, data_dir).select("category_id").distinct()
    return features.category_labels(ids)


CATEGORY_LABELS_SQL = with_clean(
    f"SELECT category_id, {CATEGORY_NAME_SQL} AS category_name "
    "FROM (SELECT DISTINCT category_id FROM clean)"
)


def enrich_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with at least 1000 views plus the five derived columns."""
    return enriched(spark, data_dir)


ENRICH_SNAPSHOTS_SQL = ENRICHED_SNAPSHOTS_SQL


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned category id named by the category table, with its rows."""
    dim = read_table(spark, data_dir, "category_names")
    return joins.category_lookup(clean(spark, data_dir), dim)


CATEGORY_LOOKUP_SQL = with_clean(
    """SELECT c.category_id, COALESCE(n.category_name, 'Other') AS category_name,
       c.num_rows
FROM (SELECT category_id, count(*) AS num_rows FROM clean GROUP BY category_id) c
LEFT JOIN category_names n ON n.category_id = c.category_id"""
)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, cleaned and view-floored row counts of the export."""
    return quality.count_rows(clean(spark, data_dir))


COUNT_ROWS_SQL = with_clean(
    """SELECT count(*) AS raw_rows, count(*) AS clean_rows,
       count(*) FILTER (WHERE views >= 1000) AS filtered_rows
FROM clean"""
)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and rows without a title (null or empty) over the whole export."""
    return quality.quality_counts(raw_snapshots(spark, data_dir))


QUALITY_COUNTS_SQL = """
SELECT count(*) AS num_rows,
       count(*) FILTER (WHERE title IS NULL OR title = '') AS bad_rows
FROM video_snapshots
"""


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered two or more times, with their number of copies."""
    return quality.duplicate_rows(raw_snapshots(spark, data_dir))


_ALL_COLUMNS = ", ".join(
    (
        "video_id", "trending_date", "title", "channel_title", "category_id",
        "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
        "thumbnail_link", "comments_disabled", "ratings_disabled",
        "video_error_or_removed", "description",
    )
)

DUPLICATE_SNAPSHOT_REPORT_SQL = f"""
SELECT video_id, trending_date, title, count(*) AS copies
FROM video_snapshots GROUP BY {_ALL_COLUMNS} HAVING count(*) >= 2
"""
