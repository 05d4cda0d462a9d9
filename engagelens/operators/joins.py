"""Keyed joins: viewers to actions, categories to names, main to regional exports.

Spark picks the join strategy from size estimates and, with adaptive execution,
from the real shuffle sizes: a side below the broadcast threshold is broadcast,
anything larger is sort-merge joined. No broadcast is asked for by hand.

Actions are skewed (one viewer makes a large share of them). An inner join lets
adaptive execution split a hot partition on either side, but a left outer join can
only be split on its left side, which here is the small, even viewers table. So the
left join is built as the inner join plus the viewers without any action, found
with an anti join against the distinct acting viewer ids, whose partial
aggregation collapses the hot viewer to one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.categories import OTHER

VIEWER_COLUMNS = ("viewer_id", "handle", "display_name")
ACTION_FIELDS = ("action_id", "video_id", "action", "day", "action_ts")


def left_join_skewed(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left outer join of ``left`` to ``right`` on ``on`` for a right side with hot keys.

    Built as the inner join (adaptive execution can split a hot partition on either
    side of it) plus the ``left`` rows whose key never occurs in ``right``, found with
    an anti join against the distinct keys of ``right``; their ``right`` columns are
    typed nulls. Same rows as ``left.join(right, on, "left")``, null keys included.
    """
    inner = left.join(right, on, "inner")
    keys = right.where(F.col(on).isNotNull()).select(on).distinct()
    right_cols = [f for f in right.schema.fields if f.name != on]
    lonely = left.join(keys, on, "left_anti").select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_cols]
    )
    return inner.unionByName(lonely.select(*inner.columns))


def action_rows(actions: DataFrame) -> DataFrame:
    """Actions with the ``detail`` struct flattened to ``action`` and ``day``."""
    return actions.select(
        "viewer_id",
        "action_id",
        "video_id",
        F.col("detail.action").alias("action"),
        F.col("detail.day").alias("day"),
        "action_ts",
    )


def join_viewer_actions_inner(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Every (viewer, action) pair with equal ``viewer_id``; null ids never match."""
    left = viewers.select(*VIEWER_COLUMNS)
    return left.join(action_rows(actions), "viewer_id", "inner").select(
        *VIEWER_COLUMNS, *ACTION_FIELDS
    )


def viewers_without_actions(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Viewers rows whose id occurs in no action."""
    acting = actions.where(F.col("viewer_id").isNotNull()).select("viewer_id").distinct()
    return viewers.select(*VIEWER_COLUMNS).join(acting, "viewer_id", "left_anti")


def join_viewer_actions_left(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """The inner join plus every viewer without actions once, with null action fields."""
    joined = left_join_skewed(viewers.select(*VIEWER_COLUMNS), action_rows(actions), "viewer_id")
    return joined.select(*VIEWER_COLUMNS, *ACTION_FIELDS)


def viewer_activity(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """The left join with ``matched`` telling joined rows from viewers without actions.

    Every action has an ``action_id``, so a row is matched exactly when it has one.
    """
    joined = join_viewer_actions_left(viewers, actions)
    return joined.select(
        *VIEWER_COLUMNS,
        "action_id",
        "video_id",
        "action",
        "day",
        F.col("action_id").isNotNull().alias("matched"),
    )


def orphan_actions(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Distinct actions whose set viewer id is unknown to ``viewers``.

    The anti join runs first, so the deduplication by ``action_id`` only sees the
    few orphans.
    """
    known = viewers.select("viewer_id")
    orphans = actions.where(F.col("viewer_id").isNotNull()).join(
        known, "viewer_id", "left_anti"
    )
    return orphans.select("action_id", "viewer_id", "action_ts").dropDuplicates(
        ["action_id"]
    )


def category_lookup(clean: DataFrame, dim: DataFrame, default: str = OTHER) -> DataFrame:
    """Per distinct category id: its name in ``dim`` (``default`` if absent) and rows.

    Rows are counted per id first, so the join sees one row per id and the
    dimension table, whose ids must be unique, never multiplies rows.
    """
    per_id = clean.groupBy("category_id").agg(F.count(F.lit(1)).alias("num_rows"))
    names = dim.select("category_id", "category_name")
    return per_id.join(names, "category_id", "left").select(
        "category_id",
        F.coalesce(F.col("category_name"), F.lit(default)).alias("category_name"),
        "num_rows",
    )


def rows_per_video(df: DataFrame, name: str) -> DataFrame:
    """Rows per ``video_id`` in a column called ``name``."""
    return df.groupBy("video_id").agg(F.count(F.lit(1)).alias(name))


def cross_region_videos(main: DataFrame, regional: DataFrame) -> DataFrame:
    """Videos in both exports with their row counts in each; ids compare exactly."""
    return rows_per_video(main, "rows_main").join(
        rows_per_video(regional, "rows_regional"), "video_id", "inner"
    )


def videos_missing_from_region(main: DataFrame, regional: DataFrame) -> DataFrame:
    """Videos of the main export that never occur in the regional one, with their rows."""
    seen = regional.select("video_id").distinct()
    return rows_per_video(main, "num_rows").join(seen, "video_id", "left_anti")
