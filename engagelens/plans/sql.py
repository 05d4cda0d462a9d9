"""Shared SQL fragments for the SQL restatements of the plans.

Each plan comes with a restatement, in plain SQL over the raw tables, of what it
computes; tests run it in an embedded SQL engine and compare the results. The
fragments below are the cleaning and enrichment steps every snapshot query starts
from.
"""

from __future__ import annotations

from engagelens.functions.categories import DEFAULT_CATEGORY_NAMES, OTHER

# A counter text converts when it is plain digits with at most a final line break.
_DIGITS = r"'^[0-9]+(\r?\n)?$'"


def reading_sql(col: str, dtype: str = "BIGINT") -> str:
    """SQL for a counter that was read: digits convert, anything else or overflow is null."""
    return (
        f"CASE WHEN regexp_matches({col}, {_DIGITS}) "
        f"THEN TRY_CAST(regexp_replace({col}, '\\r?\\n$', '') AS {dtype}) END"
    )


def count_sql(col: str, dtype: str = "BIGINT") -> str:
    """SQL for the counter rule: digits convert, anything else or overflow is 0."""
    return f"COALESCE({reading_sql(col, dtype)}, 0)"


def publish_time_sql(col: str = "publish_time") -> str:
    """SQL for the publish-time rule on its first 19 characters."""
    head = f"replace(substr({col}, 1, 19), 'T', ' ')"
    return (
        f"CASE WHEN regexp_matches({head}, "
        f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"AND substr({head}, 1, 4) <> '0000' "
        f"THEN try_strptime({head}, '%Y-%m-%d %H:%M:%S') END"
    )


def trending_day_sql(col: str = "trending_date") -> str:
    """SQL for reading ``yy.dd.mm`` as a date in year 20yy, null unless real."""
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}$') "
        f"THEN TRY_CAST('20' || substr({col}, 1, 2) || '-' || substr({col}, 7, 2) "
        f"|| '-' || substr({col}, 4, 2) AS DATE) END"
    )


def bucket_sql(key: str, seed: int = 42) -> str:
    """SQL for the keyed bucket: MD5 hex prefix of '<seed>:<key>' modulo 10000."""
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT % 10000)"


# Cleaned snapshots of the main export, all columns in export order.
CLEAN_SNAPSHOTS_SQL = f"""
SELECT video_id, trending_date, title, channel_title,
       {count_sql('category_id', 'INTEGER')} AS category_id,
       {publish_time_sql()} AS publish_time,
       tags,
       {count_sql('views')} AS views,
       {count_sql('likes')} AS likes,
       {count_sql('dislikes')} AS dislikes,
       {count_sql('comment_count')} AS comment_count,
       thumbnail_link,
       COALESCE(comments_disabled, 'False') AS comments_disabled,
       COALESCE(ratings_disabled, 'False') AS ratings_disabled,
       COALESCE(video_error_or_removed, 'False') AS video_error_or_removed,
       description
FROM video_snapshots
"""

def category_name_sql(col: str = "category_id") -> str:
    """SQL CASE naming a category id by the fixed category map, 'Other' otherwise."""
    arms = " ".join(
        f"WHEN {k} THEN '{v.replace(chr(39), chr(39) * 2)}'"
        for k, v in DEFAULT_CATEGORY_NAMES.items()
    )
    return f"CASE {col} {arms} ELSE '{OTHER}' END"


CATEGORY_NAME_SQL = category_name_sql()

# Enriched snapshots: cleaned rows with at least 1000 views plus derived columns.
ENRICHED_SNAPSHOTS_SQL = f"""
SELECT *,
       likes + comment_count AS engagement,
       CASE WHEN views > 0 THEN (likes + comment_count) / views ELSE 0.0 END
           AS engagement_rate,
       CAST(hour(publish_time) AS INTEGER) AS publish_hour,
       strftime(publish_time, '%a') AS publish_day,
       {CATEGORY_NAME_SQL} AS category_name
FROM ({CLEAN_SNAPSHOTS_SQL}) AS clean
WHERE views >= 1000
"""


def with_clean(body: str) -> str:
    """A query over ``clean`` (cleaned snapshots)."""
    return f"WITH clean AS ({CLEAN_SNAPSHOTS_SQL})\n{body}"


def with_enriched(body: str, **steps: str) -> str:
    """A query over ``enriched`` (enriched snapshots) and named ``steps`` that build on it."""
    more = "".join(f",\n{name} AS ({sql})" for name, sql in steps.items())
    return f"WITH enriched AS ({ENRICHED_SNAPSHOTS_SQL}){more}\n{body}"
