"""Cleaning a raw export: names, types, defaults and row filters.

All steps are projections or filters, so they pipeline into the scan with no
shuffle, and Spark prunes every column a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.parsing import (
    fill_flag,
    parse_category,
    parse_count,
    parse_publish_time,
)
from engagelens.schema import COUNTERS, FLAGS

# Typed defaults for columns an export may lack, in the order they are added.
COLUMN_DEFAULTS = (
    ("views", "bigint", 0),
    ("likes", "bigint", 0),
    ("dislikes", "bigint", 0),
    ("comment_count", "bigint", 0),
    ("category_id", "int", 0),
    ("publish_time", "timestamp_ntz", None),
    ("comments_disabled", "string", "False"),
    ("ratings_disabled", "string", "False"),
    ("video_error_or_removed", "string", "False"),
)

MIN_VIEWS = 1000


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name; values and order are untouched."""
    names = [c.strip() for c in df.columns]
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def ensure_columns(df: DataFrame, defaults=COLUMN_DEFAULTS) -> DataFrame:
    """Append absent columns with their typed defaults; present columns stay as they are."""
    present = set(df.columns)
    missing = {
        name: F.lit(value).cast(dtype)
        for name, dtype, value in defaults
        if name not in present
    }
    return df.withColumns(missing) if missing else df


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Type and default a raw export, one output row per input row.

    Counters become bigint and ``category_id`` int by the digits rule (anything else
    is 0), ``publish_time`` a zone-free timestamp by its first 19 characters (null
    when malformed or impossible), and null flags ``'False'``. Names are trimmed
    first; absent columns are appended with their defaults; all other columns pass
    through. Nothing is deduplicated: a row is one daily snapshot.
    """
    df = trim_headers(raw)
    present = set(df.columns)
    typed = {c: parse_count(c) for c in COUNTERS if c in present}
    if "category_id" in present:
        typed["category_id"] = parse_category("category_id")
    if "publish_time" in present:
        typed["publish_time"] = parse_publish_time("publish_time")
    typed.update({c: fill_flag(c) for c in FLAGS if c in present})
    return ensure_columns(df.withColumns(typed))


def fill_flags(df: DataFrame, cols=FLAGS) -> DataFrame:
    """Null flags become ``'False'``; every other flag text is kept exactly."""
    return df.withColumns({c: fill_flag(c) for c in cols if c in df.columns})


def min_views(df: DataFrame, n: int = MIN_VIEWS) -> DataFrame:
    """Rows with at least ``n`` views (inclusive)."""
    return df.where(F.col("views") >= F.lit(n))


def titled_rows(df: DataFrame, col: str = "title") -> DataFrame:
    """Rows whose title is neither null nor empty; white-space-only titles stay."""
    return df.where(F.length(F.col(col)) > 0)
