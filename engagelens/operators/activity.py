"""What viewers do: counts, visits and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Kinds of viewer action counted in their own column.
ACTION_KINDS = ("watch", "like", "comment", "share", "dislike")


def action_kind(col: str = "detail.action"):
    """Action kind trimmed of white space and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def viewer_activity_summary(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Per viewer: distinct actions in total and per kind, zeros for the inactive.

    Redeliveries (same ``action_id``) are dropped first; the per-viewer counts are a
    partial aggregation, so the hot viewer is combined on the map side, and the
    final left join sees one row per viewer on each side.
    """
    distinct_actions = (
        actions.where(F.col("viewer_id").isNotNull())
        .select("action_id", "viewer_id", action_kind().alias("kind"))
        .distinct()
    )
    counts = distinct_actions.groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("num_actions"),
        *[F.count_if(F.col("kind") == F.lit(k)).alias(f"num_{k}") for k in ACTION_KINDS],
    )
    cols = ["num_actions", *[f"num_{k}" for k in ACTION_KINDS]]
    return (
        viewers.select("viewer_id")
        .join(counts, "viewer_id", "left")
        .select("viewer_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])
    )


def video_action_funnel(actions: DataFrame) -> DataFrame:
    """Per video: distinct actions in total and per kind, and likes per watch.

    Redeliveries (same ``action_id``) count once. ``like_rate`` is likes over watches,
    null for a video nobody watched. Counts are a partial aggregation, so a popular
    video is combined on the map side.
    """
    distinct_actions = (
        actions.where(F.col("video_id").isNotNull())
        .select("action_id", "video_id", action_kind().alias("kind"))
        .distinct()
    )
    counts = distinct_actions.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("num_actions"),
        *[F.count_if(F.col("kind") == F.lit(k)).alias(f"num_{k}") for k in ACTION_KINDS],
    )
    return counts.withColumn(
        "like_rate",
        F.when(F.col("num_watch") > 0, F.col("num_like") / F.col("num_watch")),
    )


def country_code(col: str = "country"):
    """Two-letter country code, trimmed and upper-cased; any other text, such as ``??``, is null."""
    code = F.upper(F.trim(F.col(col)))
    return F.when(code.rlike(r"^[A-Z]{2}$"), code)


def actions_by_country(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Per viewer country: viewers, viewers with any action, and their distinct actions.

    Actions are counted per viewer first (redeliveries once), so the join to the
    viewers sees one row per viewer; actions of unknown viewers are not counted.
    """
    per_viewer = (
        actions.where(F.col("viewer_id").isNotNull())
        .select("action_id", "viewer_id")
        .dropDuplicates(["action_id"])
        .groupBy("viewer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = viewers.select("viewer_id", country_code().alias("country")).join(
        per_viewer, "viewer_id", "left"
    )
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("num_viewers"),
        F.count("n").alias("active_viewers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("num_actions"),
    )


def daily_active_viewers(actions: DataFrame) -> DataFrame:
    """Per calendar day of the action time: distinct actions and distinct viewers.

    Redeliveries (same ``action_id``) count once. Actions without a viewer count as
    actions but not as viewers; actions without a time form the null day. Viewers
    are counted in two partial aggregations, (day, viewer) then day, so the hot
    viewer and the busiest day are both combined on the map side.
    """
    per_viewer_day = (
        actions.select("action_id", "viewer_id", F.to_date("action_ts").alias("action_day"))
        .dropDuplicates(["action_id"])
        .groupBy("action_day", "viewer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_viewer_day.groupBy("action_day").agg(
        F.sum("n").alias("num_actions"),
        F.count("viewer_id").alias("active_viewers"),
    )


def activation_by_join_month(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Per month of joining: viewers, viewers who acted, and days to their first action.

    ``join_month`` is the first day of the month of ``joined_at`` (null when unknown).
    A viewer is active with at least one action; ``avg_days_to_first_action`` is the
    mean, over viewers with a known join time and a timed action, of the calendar days
    from joining to the first action (negative when the first action is earlier).
    Actions are reduced to one row per viewer by a partial aggregation before the
    join, so the hot viewer reaches it as one row.
    """
    first = (
        actions.where(F.col("viewer_id").isNotNull())
        .groupBy("viewer_id")
        .agg(F.min("action_ts").alias("first_action_ts"), F.count(F.lit(1)).alias("n"))
    )
    joined = viewers.select(
        "viewer_id", F.trunc(F.to_date("joined_at"), "month").alias("join_month"), "joined_at"
    ).join(first, "viewer_id", "left")
    days = F.datediff(F.to_date("first_action_ts"), F.to_date("joined_at"))
    return joined.groupBy("join_month").agg(
        F.count(F.lit(1)).alias("num_viewers"),
        F.count("n").alias("active_viewers"),
        F.avg(days).alias("avg_days_to_first_action"),
    )


# An action arriving more than this many hours after it happened counts as late.
LATE_AFTER_HOURS = 24


def action_arrival_lag(actions: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per calendar day of the action time: actions, late arrivals and the largest lag.

    The lag is ``ingested_at`` minus ``action_ts``, exact to the microsecond and
    without a time zone. Redeliveries (same ``action_id``) count once. The figures
    show how far behind event time a stream must wait to see a day complete.
    """
    lag_us = F.timestamp_diff("MICROSECOND", F.col("action_ts"), F.col("ingested_at"))
    distinct_actions = actions.select(
        "action_id", F.to_date("action_ts").alias("action_day"), lag_us.alias("lag_us")
    ).dropDuplicates(["action_id"])
    hour_us = 3_600_000_000
    return distinct_actions.groupBy("action_day").agg(
        F.count(F.lit(1)).alias("num_actions"),
        F.count_if(F.col("lag_us") > F.lit(late_after_hours * hour_us)).alias("late_actions"),
        (F.max("lag_us") / F.lit(hour_us)).alias("max_lag_hours"),
    )


def video_country_reach(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Per video: known viewers who acted on it, their countries and the top country.

    Actions are first reduced to distinct (video, viewer) pairs, a partial
    aggregation that folds a viewer's repeated actions on one video together before
    the join; the join to ``viewers`` (one row per viewer) is one adaptive execution
    can split where the hot viewer lands. Viewers of unknown country count in
    ``num_viewers`` only. ``top_country`` has the most viewers, ties going to the
    code first in order; it is null when no viewer has a known country. Actions of
    viewers missing from ``viewers`` are left out.
    """
    pairs = (
        actions.where(F.col("video_id").isNotNull() & F.col("viewer_id").isNotNull())
        .select("video_id", "viewer_id")
        .distinct()
    )
    coded = viewers.select("viewer_id", country_code().alias("country"))
    per_country = (
        pairs.join(coded, "viewer_id", "inner")
        .groupBy("video_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.col("country").isNotNull()
    per_video = per_country.groupBy("video_id").agg(
        F.sum("n").alias("num_viewers"),
        F.count("country").alias("num_countries"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("k"), F.col("country").alias("c")))).alias(
            "top"
        ),
    )
    return per_video.select(
        "video_id",
        "num_viewers",
        "num_countries",
        F.col("top.c").alias("top_country"),
        (-F.col("top.k")).alias("top_country_viewers"),
    )


def viewer_sessions(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each viewer's visits: runs of actions with no pause longer than ``gap_minutes``.

    Redelivered actions count once, those without a viewer not at all. Pauses are first
    looked for within each hour of a viewer, where only a few pieces of visits can start.
    Then the pieces of a viewer are joined up, so the actions of a very busy viewer
    are never sorted by one task. A visit may last any time and cross midnight.
    """
    pause = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    distinct = (
        actions.where(F.col("viewer_id").isNotNull())
        .select("action_id", "viewer_id", "video_id", "action_ts")
        .dropDuplicates(["action_id"])
        .withColumn("hour", F.date_trunc("hour", "action_ts"))
    )
    within = Window.partitionBy("viewer_id", "hour").orderBy("action_ts")
    starts = F.col("action_ts") > F.lag("action_ts").over(within) + pause
    per_video = (
        distinct.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
        .withColumn("piece", F.sum("starts").over(within))
        .groupBy("viewer_id", "hour", "piece", "video_id")
        .agg(
            F.min("action_ts").alias("first"),
            F.max("action_ts").alias("last"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    pieces = per_video.groupBy("viewer_id", "hour", "piece").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    in_order = Window.partitionBy("viewer_id").orderBy("first")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.col("first") > before + pause), F.col("first"))
    visits = pieces.withColumn("opens", opens).select(
        "viewer_id",
        "hour",
        "piece",
        F.last("opens", ignorenulls=True).over(in_order).alias("session_start"),
    )
    in_visit = per_video.join(visits, ["viewer_id", "hour", "piece"])
    per_visit_video = in_visit.groupBy("viewer_id", "session_start", "video_id").agg(
        F.max("last").alias("last"), F.sum("n").alias("n")
    )
    return per_visit_video.groupBy("viewer_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n").alias("num_actions"),
        F.count("video_id").alias("num_videos"),
    )


def viewer_retention(actions: DataFrame) -> DataFrame:
    """Of the viewers who first acted in a month, how many acted in it and each later month.

    A viewer is reduced to the set of months with any action, a partial aggregation whose
    result is as small as the calendar, so repeated and late rows change nothing.
    """
    month = F.trunc(F.to_date("action_ts"), "month")
    active = F.collect_set(month).alias("months")
    viewers = actions.where(F.col("viewer_id").isNotNull()).groupBy("viewer_id").agg(active)
    active = viewers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("m"))
    since = F.months_between("m", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_viewers")
    )
    # Everyone in a cohort is active in its first month.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_viewers")))
    counts = counts.withColumn("cohort_viewers", cohort.over(Window.partitionBy("cohort_month")))
    return counts.select(
        "cohort_month",
        "months_since",
        "cohort_viewers",
        "active_viewers",
        (F.col("active_viewers") / F.col("cohort_viewers")).alias("retention"),
    )


def rolling_active_viewers(actions: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per calendar day, the distinct viewers active in the last ``spans`` days, this one included.

    A viewer counts from an active day until the span has passed or the next active day
    takes over. Only the first and the last day of such a stretch are noted, and the counts
    are running sums over the calendar, so no row is copied into every span it falls in.
    ``stickiness`` is the share of the viewers of the longest span who were active on the day.
    """
    active = (
        actions.where(F.col("viewer_id").isNotNull() & F.col("action_ts").isNotNull())
        .select("viewer_id", F.to_date("action_ts").alias("day"))
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("viewer_id").orderBy("day"))
    ends = [F.least(F.date_add("day", n), following).alias(f"end_{n}") for n in spans]
    changes = [F.struct("day", *[F.lit(1).alias(f"n_{n}") for n in spans])]
    for n in spans:
        values = [F.lit(-1 if m == n else 0).alias(f"n_{m}") for m in spans]
        changes.append(F.struct(F.col(f"end_{n}").alias("day"), *values))
    changes = active.select("day", *ends).select(F.inline(F.array(*changes)))
    changes = changes.groupBy("day").agg(*[F.sum(f"n_{n}").alias(f"n_{n}") for n in spans])

    calendar = active.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = calendar.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day is left, few enough for one task.
    so_far = Window.orderBy("day")
    counts = calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"n_{n}").over(so_far), F.lit(0)).alias(f"active_{n}d") for n in spans]
    )
    shortest, longest = F.col(f"active_{min(spans)}d"), F.col(f"active_{max(spans)}d")
    return counts.withColumn("stickiness", F.when(longest > 0, shortest / longest))


def next_videos(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per video, the ``n`` videos that most viewers watched next.

    Redelivered watches count once, and watching the same video again is no step. Steps
    are found within each hour of a viewer, then from each hour's last watch to the first
    one of the viewer's next hour, so a very busy viewer is never sorted by one task.
    """
    watches = (
        actions.where((action_kind() == "watch") & F.col("viewer_id").isNotNull() & F.col("video_id").isNotNull())
        .select("action_id", "viewer_id", "video_id", "action_ts")
        .dropDuplicates(["action_id"])
        .withColumn("hour", F.date_trunc("hour", "action_ts"))
    )
    within = Window.partitionBy("viewer_id", "hour").orderBy("action_ts", "action_id")
    inside = watches.select("viewer_id", "video_id", F.lead("video_id").over(within).alias("next_video_id"))
    watch = F.struct("action_ts", "action_id", "video_id")
    hours = watches.groupBy("viewer_id", "hour").agg(F.min(watch).alias("first"), F.max(watch).alias("last"))
    following = F.lead("first.video_id").over(Window.partitionBy("viewer_id").orderBy("hour"))
    across = hours.select("viewer_id", F.col("last.video_id").alias("video_id"), following.alias("next_video_id"))

    steps = inside.union(across).where(F.col("video_id") != F.col("next_video_id"))
    pairs = (
        steps.groupBy("video_id", "next_video_id", "viewer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("video_id", "next_video_id")
        .agg(F.count(F.lit(1)).alias("num_viewers"), F.sum("n").alias("num_steps"))
    )
    totals = pairs.groupBy("video_id").agg(F.sum("num_steps").alias("all_steps"))
    best = Window.partitionBy("video_id").orderBy(F.desc("num_viewers"), F.desc("num_steps"), "next_video_id")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return top.join(totals, "video_id").select(
        "video_id",
        "rank",
        "next_video_id",
        "num_viewers",
        "num_steps",
        (F.col("num_steps") / F.col("all_steps")).alias("share"),
    )
