"""Viewer and action queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import activity, joins, timeline
from engagelens.plans.reports import DAILY_STATES_SQL
from engagelens.plans.snapshots import clean
from engagelens.sources.tables import read_table


def viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewers table."""
    return read_table(spark, data_dir, "viewers")


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer actions table, redeliveries included."""
    return read_table(spark, data_dir, "viewer_actions")


def join_viewer_actions_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer paired with each of their actions."""
    return joins.join_viewer_actions_inner(viewers(spark, data_dir), actions(spark, data_dir))


_JOINED = """v.viewer_id, v.handle, v.display_name, a.action_id, a.video_id,
       a.detail.action AS action, a.detail.day AS day, a.action_ts"""

JOIN_VIEWER_ACTIONS_INNER_SQL = f"""
SELECT {_JOINED} FROM viewers v JOIN viewer_actions a ON a.viewer_id = v.viewer_id
"""


def join_viewer_actions_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join plus every viewer without actions once."""
    return joins.join_viewer_actions_left(viewers(spark, data_dir), actions(spark, data_dir))


JOIN_VIEWER_ACTIONS_LEFT_SQL = f"""
SELECT {_JOINED} FROM viewers v LEFT JOIN viewer_actions a ON a.viewer_id = v.viewer_id
"""


def orphan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions whose viewer id is set but unknown."""
    return joins.orphan_actions(viewers(spark, data_dir), actions(spark, data_dir))


ORPHAN_ACTIONS_SQL = """
SELECT DISTINCT action_id, viewer_id, action_ts FROM viewer_actions a
WHERE viewer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM viewers v WHERE v.viewer_id = a.viewer_id)
"""


def viewer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions per viewer, in total and per kind."""
    return activity.viewer_activity_summary(viewers(spark, data_dir), actions(spark, data_dir))


VIEWER_ACTIVITY_SUMMARY_SQL = """
WITH acts AS (
  SELECT DISTINCT action_id, viewer_id,
         lower(regexp_replace(detail.action, '^\\s+|\\s+$', '', 'g')) AS kind
  FROM viewer_actions WHERE viewer_id IS NOT NULL
)
SELECT v.viewer_id,
       count(a.action_id) AS num_actions,
       count(a.action_id) FILTER (WHERE kind = 'watch') AS num_watch,
       count(a.action_id) FILTER (WHERE kind = 'like') AS num_like,
       count(a.action_id) FILTER (WHERE kind = 'comment') AS num_comment,
       count(a.action_id) FILTER (WHERE kind = 'share') AS num_share,
       count(a.action_id) FILTER (WHERE kind = 'dislike') AS num_dislike
FROM viewers v LEFT JOIN acts a ON a.viewer_id = v.viewer_id
GROUP BY v.viewer_id
"""


def video_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions per video by kind, with likes per watch."""
    return activity.video_action_funnel(actions(spark, data_dir))


VIDEO_ACTION_FUNNEL_SQL = """
WITH acts AS (
  SELECT DISTINCT action_id, video_id,
         lower(regexp_replace(detail.action, '^\\s+|\\s+$', '', 'g')) AS kind
  FROM viewer_actions WHERE video_id IS NOT NULL
)
SELECT video_id, count(*) AS num_actions,
       count(*) FILTER (WHERE kind = 'watch') AS num_watch,
       count(*) FILTER (WHERE kind = 'like') AS num_like,
       count(*) FILTER (WHERE kind = 'comment') AS num_comment,
       count(*) FILTER (WHERE kind = 'share') AS num_share,
       count(*) FILTER (WHERE kind = 'dislike') AS num_dislike,
       CASE WHEN count(*) FILTER (WHERE kind = 'watch') > 0
            THEN count(*) FILTER (WHERE kind = 'like')
                 / count(*) FILTER (WHERE kind = 'watch') END AS like_rate
FROM acts GROUP BY video_id
"""


def actions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, active viewers and distinct actions per viewer country."""
    return activity.actions_by_country(viewers(spark, data_dir), actions(spark, data_dir))


ACTIONS_BY_COUNTRY_SQL = """
WITH per_viewer AS (
  SELECT viewer_id, count(*) AS n FROM (
    SELECT DISTINCT action_id, viewer_id FROM viewer_actions WHERE viewer_id IS NOT NULL
  ) GROUP BY viewer_id
),
coded AS (
  SELECT viewer_id,
         CASE WHEN regexp_matches(upper(trim(country)), '^[A-Z]{2}$')
              THEN upper(trim(country)) END AS country
  FROM viewers
)
SELECT c.country, count(*) AS num_viewers, count(p.n) AS active_viewers,
       CAST(COALESCE(sum(p.n), 0) AS BIGINT) AS num_actions
FROM coded c LEFT JOIN per_viewer p ON p.viewer_id = c.viewer_id
GROUP BY c.country
"""


def daily_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions and distinct acting viewers per calendar day of action."""
    return activity.daily_active_viewers(actions(spark, data_dir))


DAILY_ACTIVE_VIEWERS_SQL = """
SELECT action_day, count(*) AS num_actions, count(DISTINCT viewer_id) AS active_viewers
FROM (SELECT DISTINCT action_id, viewer_id, CAST(action_ts AS DATE) AS action_day
      FROM viewer_actions)
GROUP BY action_day
"""


def activation_by_join_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, active viewers and days to their first action, per month of joining."""
    return activity.activation_by_join_month(viewers(spark, data_dir), actions(spark, data_dir))


ACTIVATION_BY_JOIN_MONTH_SQL = """
WITH first AS (
  SELECT viewer_id, min(action_ts) AS first_action_ts, count(*) AS n FROM viewer_actions
  WHERE viewer_id IS NOT NULL GROUP BY viewer_id
)
SELECT CAST(date_trunc('month', v.joined_at) AS DATE) AS join_month,
       count(*) AS num_viewers, count(f.n) AS active_viewers,
       avg(date_diff('day', CAST(v.joined_at AS DATE), CAST(f.first_action_ts AS DATE)))
           AS avg_days_to_first_action
FROM viewers v LEFT JOIN first f ON f.viewer_id = v.viewer_id
GROUP BY 1
"""


def action_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, late arrivals (over a day) and the largest lag, per day of action."""
    return activity.action_arrival_lag(actions(spark, data_dir))


ACTION_ARRIVAL_LAG_SQL = """
SELECT action_day, count(*) AS num_actions,
       count(*) FILTER (WHERE lag_us > 24 * 3600000000) AS late_actions,
       max(lag_us) / 3600000000 AS max_lag_hours
FROM (SELECT DISTINCT action_id, CAST(action_ts AS DATE) AS action_day,
             epoch_us(ingested_at) - epoch_us(action_ts) AS lag_us
      FROM viewer_actions)
GROUP BY action_day
"""


def video_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known viewers, their countries and the top country of every acted-on video."""
    return activity.video_country_reach(viewers(spark, data_dir), actions(spark, data_dir))


VIDEO_COUNTRY_REACH_SQL = """
WITH pairs AS (
  SELECT DISTINCT video_id, viewer_id FROM viewer_actions
  WHERE video_id IS NOT NULL AND viewer_id IS NOT NULL
),
coded AS (
  SELECT viewer_id,
         CASE WHEN regexp_matches(upper(trim(country)), '^[A-Z]{2}$')
              THEN upper(trim(country)) END AS country
  FROM viewers
),
per_country AS (
  SELECT p.video_id, c.country, count(*) AS n
  FROM pairs p JOIN coded c ON c.viewer_id = p.viewer_id GROUP BY 1, 2
)
SELECT video_id, CAST(sum(n) AS BIGINT) AS num_viewers, count(country) AS num_countries,
       arg_min(country, (-n, country)) FILTER (WHERE country IS NOT NULL) AS top_country,
       max(n) FILTER (WHERE country IS NOT NULL) AS top_country_viewers
FROM per_country GROUP BY video_id
"""


def actions_with_video_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct action with its video's last snapshot from before that day."""
    return timeline.actions_with_video_state(actions(spark, data_dir), clean(spark, data_dir))


ACTIONS_WITH_VIDEO_STATE_SQL = f"""
WITH states AS ({DAILY_STATES_SQL}),
acts AS (SELECT DISTINCT action_id, viewer_id, video_id, action_ts FROM viewer_actions)
SELECT a.action_id, a.viewer_id, a.video_id, a.action_ts, s.trending_day AS snapshot_day,
       s.category_id, s.views, s.likes, s.comment_count,
       CAST(CAST(a.action_ts AS DATE) - s.trending_day AS INTEGER) AS days_old
FROM acts a LEFT JOIN states s ON s.video_id = a.video_id
  AND s.trending_day = (SELECT max(t.trending_day) FROM states t
                        WHERE t.video_id = a.video_id AND t.trending_day < CAST(a.action_ts AS DATE))
"""


def viewer_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's visits: runs of actions with no pause of more than 30 minutes."""
    return activity.viewer_sessions(actions(spark, data_dir))


VIEWER_SESSIONS_SQL = """
WITH acts AS (
  SELECT DISTINCT action_id, viewer_id, video_id, action_ts FROM viewer_actions
  WHERE viewer_id IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN action_ts > lag(action_ts) OVER w + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS opens
  FROM acts WINDOW w AS (PARTITION BY viewer_id ORDER BY action_ts, action_id)
),
visits AS (
  SELECT *, sum(opens) OVER (PARTITION BY viewer_id ORDER BY action_ts, action_id) AS visit FROM marked
)
SELECT viewer_id, min(action_ts) AS session_start, max(action_ts) AS session_end,
       count(*) AS num_actions, count(DISTINCT video_id) AS num_videos
FROM visits GROUP BY viewer_id, visit
"""


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers by the month of their first action, and how many act in each later month."""
    return activity.viewer_retention(actions(spark, data_dir))


VIEWER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT viewer_id, CAST(date_trunc('month', action_ts) AS DATE) AS month
  FROM viewer_actions WHERE viewer_id IS NOT NULL
),
cohorts AS (SELECT viewer_id, min(month) AS cohort_month FROM months GROUP BY viewer_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       any_value(s.n) AS cohort_viewers, count(*) AS active_viewers,
       count(*) / any_value(s.n) AS retention
FROM months m JOIN cohorts c USING (viewer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers of each day, of the last 7 days and of the last 28."""
    return activity.rolling_active_viewers(actions(spark, data_dir))


ROLLING_ACTIVE_VIEWERS_SQL = """
WITH active AS (
  SELECT DISTINCT viewer_id, CAST(action_ts AS DATE) AS day FROM viewer_actions
  WHERE viewer_id IS NOT NULL AND action_ts IS NOT NULL
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active
),
counts AS (
  SELECT c.day, count(DISTINCT viewer_id) FILTER (WHERE a.day = c.day) AS active_1d,
         count(DISTINCT viewer_id) FILTER (WHERE a.day > c.day - 7) AS active_7d,
         count(DISTINCT viewer_id) AS active_28d
  FROM calendar c LEFT JOIN active a ON a.day <= c.day AND a.day > c.day - 28 GROUP BY c.day
)
SELECT *, CASE WHEN active_28d > 0 THEN active_1d / active_28d END AS stickiness FROM counts
"""


def next_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 videos that most viewers of each video went on to watch."""
    return activity.next_videos(actions(spark, data_dir))


NEXT_VIDEOS_SQL = """
WITH watches AS (
  SELECT DISTINCT action_id, viewer_id, video_id, action_ts FROM viewer_actions
  WHERE viewer_id IS NOT NULL AND video_id IS NOT NULL
    AND lower(regexp_replace(detail.action, '^\\s+|\\s+$', '', 'g')) = 'watch'
),
steps AS (
  SELECT viewer_id, video_id,
         lead(video_id) OVER (PARTITION BY viewer_id ORDER BY action_ts, action_id) AS next_video_id
  FROM watches
),
pairs AS (
  SELECT video_id, next_video_id, count(DISTINCT viewer_id) AS num_viewers, count(*) AS num_steps
  FROM steps WHERE next_video_id <> video_id GROUP BY 1, 2
),
ranked AS (
  SELECT *, num_steps / sum(num_steps) OVER (PARTITION BY video_id) AS share,
         CAST(row_number() OVER (PARTITION BY video_id ORDER BY num_viewers DESC, num_steps DESC,
                                 next_video_id) AS INTEGER) AS rank
  FROM pairs
)
SELECT video_id, rank, next_video_id, num_viewers, num_steps, share FROM ranked WHERE rank <= 10
"""
