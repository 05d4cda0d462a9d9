"""Derived columns: engagement, publish calendar and category names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from engagelens.functions.categories import label
from engagelens.functions.parsing import engagement, publish_day, publish_hour, rate
from engagelens.operators.cleaning import MIN_VIEWS, min_views


def engagement_metrics(df: DataFrame) -> DataFrame:
    """Add ``engagement`` = likes + comments and ``engagement_rate`` = engagement / views.

    The rate is 0.0 for a row without views.
    """
    return df.withColumn("engagement", engagement()).withColumn(
        "engagement_rate", rate("engagement", "views")
    )


def publish_calendar(df: DataFrame, ts: str = "publish_time") -> DataFrame:
    """Add ``publish_hour`` (0-23) and ``publish_day`` (``Mon``..``Sun``), null for null."""
    return df.withColumns({"publish_hour": publish_hour(ts), "publish_day": publish_day(ts)})


def category_labels(df: DataFrame, mapping: dict[int, str] | None = None) -> DataFrame:
    """Add ``category_name`` from the fixed category map, ``'Other'`` for any other id."""
    return df.withColumn("category_name", label("category_id", mapping))


def enrich_snapshots(clean: DataFrame, floor: int = MIN_VIEWS) -> DataFrame:
    """Cleaned rows with at least ``floor`` views plus the five derived columns.

    Adds ``engagement``, ``engagement_rate``, ``publish_hour``, ``publish_day`` and
    ``category_name``. Nothing is deduplicated: a video fills one row per trending
    day and its counters are cumulative, so sums over rows add up snapshots.
    """
    df = min_views(clean, floor)
    df = engagement_metrics(df)
    df = publish_calendar(df)
    return category_labels(df)
