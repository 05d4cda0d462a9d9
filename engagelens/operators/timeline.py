"""A video's state day by day: what it was at a given time, and when it changed.

Everything here starts from one state per video and day, a partial aggregation. After
it a video has at most one row per calendar day, so the windows per video stay small
however many snapshots or actions a popular video has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.operators.history import latest_order_key, with_trending_day

STATE_COLUMNS = (
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "views",
    "likes",
    "dislikes",
    "comment_count",
)


def daily_states(clean: DataFrame) -> DataFrame:
    """One row per video and trending day; of several, the one that counts as the latest."""
    dated = with_trending_day(clean).where(F.col("trending_day").isNotNull())
    picked = dated.groupBy("video_id", "trending_day").agg(
        F.min(F.struct(*latest_order_key())).alias("state")
    )
    return picked.select(
        "video_id", "trending_day", *[F.col(f"state.{c}").alias(c) for c in STATE_COLUMNS]
    )


def last_before(
    moments: DataFrame, states: DataFrame, key: str, day: str, since: str, values: list[str]
) -> DataFrame:
    """For each distinct ``key`` and ``day`` in ``moments``, the last earlier row of ``states``.

    ``states`` has one row per ``key`` and day ``since``. The result has ``key``, ``day`` and the
    columns ``since`` and ``values`` of that row, and no row for days without an earlier
    state. No row is compared with a range of others: distinct days and states of a key
    are put in one order, and a window carries the last state along.
    """
    state = F.struct(since, *values)
    asked = moments.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    asked = asked.select(key, F.col(day).alias("_day")).distinct()
    asked = asked.withColumn("_state", F.lit(None).cast(states.select(state).schema[0].dataType))
    known = states.select(key, F.col(since).alias("_day"), state.alias("_state"))
    earlier = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    found = known.unionByName(asked).select(
        key, "_day", "_state", F.last("_state", ignorenulls=True).over(earlier).alias("_last")
    )
    return found.where(F.col("_state").isNull() & F.col("_last").isNotNull()).select(
        key, F.col("_day").alias(day), "_last.*"
    )


def actions_with_video_state(actions: DataFrame, clean: DataFrame) -> DataFrame:
    """Every action with its video's last snapshot from before that day.

    Redelivered actions count once; those without a video or an earlier snapshot stay,
    with nulls. ``days_old`` is the age of the snapshot, at least one day, so no figure
    from the day of the action or later gets in. The earlier snapshot is looked up once
    per video and day, and joined back on both, which spreads a popular video over its
    days.
    """
    distinct = actions.select("action_id", "viewer_id", "video_id", "action_ts").dropDuplicates(
        ["action_id"]
    )
    distinct = distinct.withColumn("day", F.to_date("action_ts"))
    values = ["category_id", "views", "likes", "comment_count"]
    days = actions.select("video_id", F.to_date("action_ts").alias("day"))
    known = last_before(days, daily_states(clean), "video_id", "day", "trending_day", values)
    return distinct.join(known, ["video_id", "day"], "left").select(
        "action_id",
        "viewer_id",
        "video_id",
        "action_ts",
        F.col("trending_day").alias("snapshot_day"),
        *values,
        F.datediff("day", "trending_day").alias("days_old"),
    )


def video_history(clean: DataFrame) -> DataFrame:
    """When each video carried which title, channel name and category.

    A version starts on a video's first dated day and on each day whose values differ from
    those of its previous dated day; nulls are equal. It lasts until the day before the
    next version, the last one without an end, so versions neither overlap nor leave gaps.
    """
    carried = ("title", "channel_title", "category_id")
    by_day = Window.partitionBy("video_id").orderBy("trending_day")
    values = F.struct(*carried)
    changed = ~values.eqNullSafe(F.lag(values).over(by_day))
    versions = (
        daily_states(clean)
        .select("video_id", "trending_day", *carried, changed.cast("int").alias("changed"))
        .withColumn("version", F.sum("changed").over(by_day).cast("int"))
        .groupBy("video_id", "version")
        .agg(
            *[F.any_value(c).alias(c) for c in carried],
            F.min("trending_day").alias("valid_from"),
            F.count(F.lit(1)).alias("num_days"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("video_id").orderBy("version"))
    return versions.select(
        "video_id",
        "version",
        *carried,
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        "num_days",
    )
