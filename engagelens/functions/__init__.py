"""Column expressions: parsing, tokenizing, hashing and category names."""

from engagelens.functions.categories import DEFAULT_CATEGORY_NAMES, OTHER, label
from engagelens.functions.hashing import bucket, key_text
from engagelens.functions.parsing import (
    engagement,
    fill_flag,
    is_count_text,
    parse_category,
    parse_count,
    parse_publish_time,
    parse_trending_day,
    publish_day,
    publish_hour,
    rate,
)

__all__ = [
    "DEFAULT_CATEGORY_NAMES",
    "OTHER",
    "bucket",
    "engagement",
    "fill_flag",
    "is_count_text",
    "key_text",
    "label",
    "parse_category",
    "parse_count",
    "parse_publish_time",
    "parse_trending_day",
    "publish_day",
    "publish_hour",
    "rate",
]
