"""Jobs over unbroken daily series of the main export's counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import series
from engagelens.plans.snapshots import raw_snapshots
from engagelens.plans.sql import reading_sql, trending_day_sql
from engagelens.schema import COUNTERS


def counter_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's counters for each day, with gaps filled from the days around them."""
    return series.repaired_counters(raw_snapshots(spark, data_dir))


def _around_sql(counter: str) -> str:
    """SQL for a counter's nearest readings before and after a day, and their days."""
    day = f"CASE WHEN {counter} IS NOT NULL THEN day END"
    return ", ".join(
        f"{pick}_value({value} IGNORE NULLS) OVER {side} AS {counter}_{name}"
        for pick, side in (("last", "before"), ("first", "after"))
        for value, name in ((counter, side), (day, f"{side}_day"))
    )


def _line_sql(c: str) -> str:
    """SQL for the straight line between these readings, rounded down."""
    return f"""CASE WHEN {c}_before IS NULL THEN {c}_after
       WHEN {c}_after IS NULL OR {c}_before_day = {c}_after_day THEN {c}_before
       ELSE CAST((CAST({c}_before AS HUGEINT) * ({c}_after_day - day)
                  + CAST({c}_after AS HUGEINT) * (day - {c}_before_day))
                 // ({c}_after_day - {c}_before_day) AS BIGINT) END AS {c}"""


COUNTER_REPAIR_SQL = f"""
WITH daily AS (
  SELECT video_id, {trending_day_sql()} AS day, {", ".join(f"max({reading_sql(c)}) AS {c}" for c in COUNTERS)}
  FROM video_snapshots WHERE {trending_day_sql()} IS NOT NULL GROUP BY 1, 2
),
days AS (
  SELECT video_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY video_id
),
around AS (
  SELECT s.video_id, s.day, {", ".join(COUNTERS)}, {", ".join(map(_around_sql, COUNTERS))}
  FROM (SELECT d.video_id, d.day, {", ".join(COUNTERS)} FROM days d LEFT JOIN daily r
        ON r.video_id IS NOT DISTINCT FROM d.video_id AND r.day = d.day) s
  WINDOW before AS (PARTITION BY video_id ORDER BY day),
         after AS (PARTITION BY video_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT video_id, day, {", ".join(map(_line_sql, COUNTERS))},
       {" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in COUNTERS)} AS num_readings
FROM around
"""


def daily_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 fastest-growing videos of each day, with their earlier places."""
    return series.daily_chart(counter_repair_job(spark, data_dir))


DAILY_CHART_SQL = f"""
WITH gains AS (
  SELECT a.day, a.video_id, a.views, a.views - b.views AS views_gain
  FROM ({COUNTER_REPAIR_SQL}) a JOIN ({COUNTER_REPAIR_SQL}) b
    ON b.video_id IS NOT DISTINCT FROM a.video_id AND b.day = a.day - 1
  WHERE a.views - b.views IS NOT NULL
),
chart AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day
    ORDER BY views_gain DESC, views DESC, video_id NULLS LAST) AS INTEGER) AS place FROM gains)
  WHERE place <= 10
)
SELECT c.day, c.place, c.video_id, any_value(c.views) AS views, any_value(c.views_gain) AS views_gain,
       max(e.place) FILTER (WHERE e.day = c.day - 1) AS prev_place, min(e.place) AS best_place,
       CAST(count(*) AS INTEGER) AS days_on_chart
FROM chart c JOIN chart e ON e.video_id IS NOT DISTINCT FROM c.video_id AND e.day <= c.day
GROUP BY c.day, c.place, c.video_id
"""
