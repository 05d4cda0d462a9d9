"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Counter columns of an export, parsed to bigint.
COUNTERS = ("views", "likes", "dislikes", "comment_count")

# Status flags of an export; they stay text.
FLAGS = ("comments_disabled", "ratings_disabled", "video_error_or_removed")

# Column order of the main trending export.
SNAPSHOT_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
)

# Column order of a regional export, which lacks some of the main one's.
REGIONAL_COLUMNS = (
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
    "tags",
    "region_code",
)

# Columns added by enrichment, in order.
ENRICHED_COLUMNS = (
    "engagement",
    "engagement_rate",
    "publish_hour",
    "publish_day",
    "category_name",
)


def text_schema(columns=SNAPSHOT_COLUMNS) -> T.StructType:
    """All-text schema of a raw export: every column a nullable string."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


SNAPSHOT_TEXT_SCHEMA = text_schema()

VIEWER_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType(), True),
        T.StructField("viewer_id", T.LongType(), True),
        T.StructField("video_id", T.StringType(), True),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("action", T.StringType(), True),
                    T.StructField("day", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("action_ts", T.TimestampNTZType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)
