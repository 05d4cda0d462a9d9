"""Unbroken daily series of a video's counters, and the charts drawn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelens.functions.parsing import read_count
from engagelens.operators.history import with_trending_day
from engagelens.schema import COUNTERS

CHART_PLACES = 10


def _on_the_line(counter: str) -> Column:
    """The counter on the straight line between its readings before and after a day."""
    before, after = f"{counter}_before", f"{counter}_after"
    return F.expr(
        f"""CASE WHEN {before} IS NULL THEN {after}.value
        WHEN {after} IS NULL OR {before}.day = {after}.day THEN {before}.value
        ELSE (CAST({before}.value AS DECIMAL(20, 0)) * datediff({after}.day, day)
              + CAST({after}.value AS DECIMAL(20, 0)) * datediff(day, {before}.day))
             div datediff({after}.day, {before}.day) END"""
    )


def repaired_counters(raw: DataFrame) -> DataFrame:
    """Every video's counters for each day from its first to its last snapshot.

    ``raw`` is an export as delivered. A day's reading is its largest readable counter. Days
    without one get the value on the line between the readings around them, rounded
    down, or the nearest reading at either end; a counter never read stays null.
    ``num_readings`` tells how many of the four were read that day. Snapshots are reduced to one row
    per video and day first, so a video has no more rows to sort than there are days.
    """
    dated = with_trending_day(raw).where(F.col("trending_day").isNotNull())
    dated = dated.select("video_id", "trending_day", *[read_count(c).alias(c) for c in COUNTERS])
    daily = dated.groupBy("video_id", "trending_day").agg(*[F.max(c).alias(c) for c in COUNTERS])

    following = F.lead("trending_day").over(Window.partitionBy("video_id").orderBy("trending_day"))
    until = F.coalesce(F.date_sub(following, 1), "trending_day")
    days = daily.withColumn("until", until).select(
        "video_id", *COUNTERS, F.posexplode(F.sequence("trending_day", "until")).alias("gap", "day")
    )
    days = days.withColumns({c: F.when(F.col("gap") == 0, F.col(c)) for c in COUNTERS})

    forward = Window.partitionBy("video_id").orderBy("day")
    backward = Window.partitionBy("video_id").orderBy(F.desc("day"))
    readings = {c: F.when(F.col(c).isNotNull(), F.struct("day", F.col(c).alias("value"))) for c in COUNTERS}
    around = days.withColumns(
        {f"{c}_before": F.last(reading, ignorenulls=True).over(forward) for c, reading in readings.items()}
    ).withColumns(
        {f"{c}_after": F.last(reading, ignorenulls=True).over(backward) for c, reading in readings.items()}
    )
    read = sum(F.col(c).isNotNull().cast("int") for c in COUNTERS)
    return around.select(
        "video_id", "day", *[_on_the_line(c).alias(c) for c in COUNTERS], read.alias("num_readings")
    )


def daily_chart(series: DataFrame, places: int = CHART_PLACES) -> DataFrame:
    """Each day's ``places`` videos with the largest gain in views, and how they stood before.

    ``series`` has one row per video and day without gaps. Spark keeps only the best of each
    partition before it brings a day together, so a day's chart never needs all its videos.
    """
    by_day = Window.partitionBy("video_id").orderBy("day")
    gains = series.select(
        "day", "video_id", "views", (F.col("views") - F.lag("views").over(by_day)).alias("views_gain")
    ).where("views_gain IS NOT NULL")
    best = Window.partitionBy("day").orderBy(
        F.desc("views_gain"), F.desc("views"), F.asc_nulls_last("video_id")
    )
    chart = gains.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places)
    yesterday = F.lag("day").over(by_day) == F.date_sub("day", 1)
    return chart.select(
        "day",
        "place",
        "video_id",
        "views",
        "views_gain",
        F.when(yesterday, F.lag("place").over(by_day)).alias("prev_place"),
        F.min("place").over(by_day).alias("best_place"),
        F.count(F.lit(1)).over(by_day).cast("int").alias("days_on_chart"),
    )
