"""Data-quality counts and row validation.

Counts are single aggregations; where a check needs distinct rows it groups by the
full row, which Spark combines partially before the shuffle, so a row delivered many
times moves once per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.parsing import (
    is_count_text,
    parse_publish_time,
    parse_trending_day,
)
from engagelens.operators.cleaning import MIN_VIEWS
from engagelens.schema import COUNTERS


def bad_title(col: str = "title"):
    """True for a null or empty title; white space alone is a title."""
    c = F.col(col)
    return c.isNull() | (c == F.lit(""))


def quality_counts(df: DataFrame, col: str = "title") -> DataFrame:
    """One row: all rows and rows whose title is null or empty."""
    return df.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(bad_title(col)).alias("bad_rows"),
    )


def count_rows(clean: DataFrame, floor: int = MIN_VIEWS) -> DataFrame:
    """One row: raw, cleaned and view-floored row counts of an export.

    Cleaning keeps every row, so one pass over the cleaned rows gives all three.
    """
    n = F.count(F.lit(1))
    return clean.agg(
        n.alias("raw_rows"),
        n.alias("clean_rows"),
        F.count_if(F.col("views") >= F.lit(floor)).alias("filtered_rows"),
    )


def duplicate_rows(df: DataFrame, report=("video_id", "trending_date", "title")) -> DataFrame:
    """Distinct rows delivered two or more times, with their number of copies.

    Rows are copies when every column is equal, a null equal to a null. Long texts are
    not shuffled: a row is counted under its ``report`` columns and a 256-bit hash of
    all its columns as text, in one pass with partial aggregation.
    """
    values = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
    return (
        df.groupBy(*report, F.sha2(values, 256).alias("row_hash"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*report, "copies")
    )


def ratings_quality(ratings: DataFrame) -> DataFrame:
    """One row of quality counts for a ratings table.

    ``repeated_rows`` is rows minus distinct rows; ``rerated_pairs`` counts
    (user, item) pairs with two or more distinct non-null ratings. The counts are
    built bottom-up: distinct rows, then pairs, then one final aggregate.
    """
    rows = ratings.groupBy("user_id", "item_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = rows.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("rating").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("rating").alias("ratings"),
    )
    return pairs.agg(
        F.sum("n").alias("num_rows"),
        F.sum("nulls").alias("null_ratings"),
        (F.sum("n") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col("ratings") >= 2).alias("rerated_pairs"),
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("item_id").alias("num_items"),
    )


def _bad_number(c: str, dtype: str):
    return ~(is_count_text(c) & F.col(c).try_cast(dtype).isNotNull())


def validation_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, the sorted failures of a raw row, and ``valid``.

    Failures: a counter or the category that does not parse under the cleaning
    rule (null included), an unreadable publish time, a null or empty title, and a
    trending date that is not a real ``yy.dd.mm`` date. Text that parses as 0 is not
    a failure.
    """
    checks = [
        F.when(_bad_number(c, "bigint"), F.lit(f"bad_{c}")) for c in COUNTERS
    ] + [
        F.when(_bad_number("category_id", "int"), F.lit("bad_category_id")),
        F.when(parse_publish_time("publish_time").isNull(), F.lit("bad_publish_time")),
        F.when(bad_title(), F.lit("missing_title")),
        F.when(parse_trending_day("trending_date").isNull(), F.lit("bad_trending_date")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return raw.withColumn("reasons", reasons).withColumn(
        "valid", F.size("reasons") == F.lit(0)
    )
