"""Operators on small hand-built rows, each with its awkward cases."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagelens.functions import parsing
from engagelens.operators import (
    cleaning,
    features,
    history,
    joins,
    quality,
    reports,
    sampling,
)
from engagelens.schema import SNAPSHOT_COLUMNS
from engagelens.sources.csv import read_csv, read_report, write_report


def raw_rows(spark, rows):
    """Raw export rows from dicts; absent columns are null."""
    data = [tuple(r.get(c) for c in SNAPSHOT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))


def snap(**kw):
    base = {
        "video_id": "v1",
        "trending_date": "26.16.04",
        "title": "a title",
        "channel_title": "chan",
        "category_id": "10",
        "publish_time": "2026-01-15T17:13:01.000Z",
        "views": "5000",
        "likes": "100",
        "dislikes": "1",
        "comment_count": "10",
    }
    base.update(kw)
    return base


# ---- cleaning ----------------------------------------------------------------


def test_trim_headers_keeps_values_and_order(spark):
    df = spark.createDataFrame([(" a ", "b")], "` video_id` string, `title ` string")
    out = cleaning.trim_headers(df)
    assert out.columns == ["video_id", "title"]
    assert out.first() == (" a ", "b")


def test_clean_keeps_rows_and_columns(spark):
    raw = raw_rows(spark, [snap(), snap(), snap(views="-5", category_id="n/a", publish_time=None)])
    clean = cleaning.clean_snapshots(raw)
    assert clean.columns == list(SNAPSHOT_COLUMNS)
    assert clean.count() == 3
    types = dict(clean.dtypes)
    assert types["views"] == "bigint" and types["category_id"] == "int"
    assert types["publish_time"] == "timestamp_ntz" and types["comments_disabled"] == "string"
    bad = clean.where(F.col("views") == 0).first()
    assert (bad.category_id, bad.publish_time, bad.comments_disabled) == (0, None, "False")


def test_ensure_columns_adds_typed_defaults(spark):
    narrow = spark.createDataFrame(
        [("v", "7", "True")], "video_id string, views string, comments_disabled string"
    )
    out = cleaning.clean_snapshots(narrow)
    assert out.columns == [
        "video_id", "views", "comments_disabled", "likes", "dislikes", "comment_count",
        "category_id", "publish_time", "ratings_disabled", "video_error_or_removed",
    ]
    row = out.first()
    assert (row.views, row.likes, row.category_id, row.publish_time) == (7, 0, 0, None)
    assert (row.comments_disabled, row.ratings_disabled) == ("True", "False")
    assert dict(out.dtypes)["likes"] == "bigint"


def test_min_views_is_inclusive(spark):
    raw = raw_rows(spark, [snap(views="999"), snap(views="1000"), snap(views="1e3")])
    kept = cleaning.min_views(cleaning.clean_snapshots(raw))
    assert [r.views for r in kept.collect()] == [1000]


def test_titled_rows_keep_white_space(spark):
    titles = [None, "", " ", "\t", "ok"]
    raw = raw_rows(spark, [snap(title=t) for t in titles])
    assert sorted(r.title for r in cleaning.titled_rows(raw).collect()) == ["\t", " ", "ok"]


def test_enrich_adds_columns(spark):
    raw = raw_rows(spark, [snap(category_id="44", views="1000", likes="5", comment_count="5")])
    row = features.enrich_snapshots(cleaning.clean_snapshots(raw)).first()
    assert (row.engagement, row.engagement_rate) == (10, 0.01)
    assert (row.publish_hour, row.publish_day, row.category_name) == (17, "Thu", "Other")


# ---- reports -----------------------------------------------------------------


def enriched_of(spark, rows):
    return features.enrich_snapshots(cleaning.clean_snapshots(raw_rows(spark, rows)))


def test_category_rate_is_mean_of_ratios(spark):
    df = enriched_of(
        spark,
        [
            snap(views="1000", likes="100", comment_count="0"),
            snap(views="100000", likes="100", comment_count="0"),
        ],
    )
    row = reports.top_categories(df).first()
    assert row.avg_engagement_rate == pytest.approx(0.0505)
    assert (row.total_views, row.num_records) == (101000, 2)


def test_channel_stats_count_snapshots(spark):
    df = enriched_of(spark, [snap(trending_date=d) for d in ("26.01.01", "26.02.01", "26.03.01")])
    row = reports.channel_stats(df).first()
    assert (row.num_videos, row.total_views) == (3, 15000)


def test_best_hours_null_hour_is_a_group(spark):
    df = enriched_of(spark, [snap(publish_time=None), snap(), snap(publish_time="bad")])
    rows = {r.publish_hour: r.avg_rate for r in reports.best_hours(df).collect()}
    assert set(rows) == {None, 17}


def test_top_videos_ties_are_fixed(spark):
    rows = [snap(video_id=f"v{i:02d}", likes="100", comment_count="0") for i in range(30)]
    df = enriched_of(spark, rows)
    first = [r.video_id for r in reports.top_videos(df.repartition(1), k=7).collect()]
    second = [r.video_id for r in reports.top_videos(df.repartition(5), k=7).collect()]
    assert first == second == [f"v{i:02d}" for i in range(7)]


def test_channel_rank_per_category(spark):
    rows = [snap(channel_title=f"c{i}", likes=str(100 + i), category_id="10") for i in range(12)]
    rows += [snap(channel_title=None, likes="500", category_id="10")]
    ranked = reports.channel_rank_per_category(enriched_of(spark, rows), k=3).collect()
    assert [(r.rank, r.channel_title) for r in sorted(ranked, key=lambda r: r.rank)] == [
        (1, None), (2, "c11"), (3, "c10"),
    ]


# ---- keywords ----------------------------------------------------------------


# ---- history -----------------------------------------------------------------


def test_latest_snapshot_rules(spark):
    rows = [
        snap(trending_date="26.01.01", views="9000"),
        snap(trending_date="26.02.01", views="5000", title="b"),
        snap(trending_date="26.02.01", views="5000", title=None),
        snap(trending_date="26.02.01", views="5000", title="a"),
        snap(trending_date="26.31.02", views="99999"),
        snap(video_id="V1", trending_date="bad"),
    ]
    latest = history.latest_snapshot_per_video(cleaning.clean_snapshots(raw_rows(spark, rows)))
    got = {r.video_id: r for r in latest.collect()}
    assert set(got) == {"v1"}
    assert (got["v1"].trending_day, got["v1"].title, got["v1"].num_snapshots) == (
        dt.date(2026, 1, 2), "a", 4,
    )


def test_merge_latest_equals_latest_of_union(spark):
    rows = [snap(trending_date=f"26.{d:02d}.01", views=str(1000 + d)) for d in range(1, 9)]
    clean = cleaning.clean_snapshots(raw_rows(spark, rows))
    first = history.latest_snapshot_per_video(clean.where(F.col("views") % 2 == 0))
    second = history.latest_snapshot_per_video(clean.where(F.col("views") % 2 == 1))
    merged = history.merge_latest(first.unionByName(second)).collect()
    whole = history.latest_snapshot_per_video(clean).collect()
    assert merged == whole


def test_daily_growth(spark):
    rows = [
        snap(trending_date="26.01.01", views="100", likes="10"),
        snap(trending_date="26.01.01", views="150", likes="5"),
        snap(trending_date="26.04.01", views="120", likes="20"),
    ]
    out = history.video_daily_growth(cleaning.clean_snapshots(raw_rows(spark, rows)))
    got = sorted(out.collect(), key=lambda r: r.trending_day)
    assert (got[0].views, got[0].likes, got[0].prev_day, got[0].views_gain) == (150, 10, None, None)
    assert (got[1].views_gain, got[1].likes_gain, got[1].days_since_prev) == (-30, 10, 3)


def test_days_trending(spark):
    rows = [snap(trending_date="26.01.01"), snap(trending_date="26.01.01"),
            snap(trending_date="26.05.01"), snap(trending_date=None)]
    row = history.days_trending_per_video(cleaning.clean_snapshots(raw_rows(spark, rows))).first()
    assert (row.first_day, row.last_day, row.num_days, row.num_rows) == (
        dt.date(2026, 1, 1), dt.date(2026, 1, 5), 2, 4,
    )


def _day_text(d):
    return f"{d:%y}.{d:%d}.{d:%m}"


def _streaks_brute_force(pairs):
    """Streak figures per channel from (channel, day) pairs, by walking sorted days."""
    out = {}
    for chan in {c for c, _ in pairs}:
        days = sorted({d for c, d in pairs if c == chan})
        runs, start = [], days[0]
        for prev, cur in zip(days, days[1:]):
            if (cur - prev).days != 1:
                runs.append((start, prev))
                start = cur
        runs.append((start, days[-1]))
        lengths = [(e - s).days + 1 for s, e in runs]
        best = max(lengths)
        out[chan] = (days[0], days[-1], len(days), len(runs), best,
                     min(s for (s, _), n in zip(runs, lengths) if n == best))
    return out


def test_channel_streaks_match_brute_force(spark):
    import random

    rng = random.Random(7)
    base = dt.date(2025, 12, 20)
    pairs, rows = [], []
    for chan in ("a", "b", None, "hot"):
        n = 200 if chan == "hot" else 25
        for _ in range(n):
            d = base + dt.timedelta(days=rng.randrange(40))
            pairs.append((chan, d))
            rows.append(snap(channel_title=chan, trending_date=_day_text(d)))
    # Unreadable trending dates do not count as days.
    rows += [snap(channel_title="a", trending_date=t) for t in ("26.31.02", None, "x")]
    rows.append(snap(channel_title="only_bad", trending_date="26.99.01"))
    out = history.channel_trending_streaks(cleaning.clean_snapshots(raw_rows(spark, rows)))
    got = {r.channel_title: tuple(r)[1:] for r in out.collect()}
    assert got == _streaks_brute_force(pairs)


def test_channel_streaks_tied_longest_runs(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 5), dt.date(2026, 1, 6),
            dt.date(2026, 12, 31), dt.date(2027, 1, 1)]
    rows = [snap(trending_date=_day_text(d)) for d in days]
    row = history.channel_trending_streaks(
        cleaning.clean_snapshots(raw_rows(spark, rows))
    ).first()
    assert (row.num_days, row.num_streaks, row.longest_streak) == (6, 3, 2)
    assert row.longest_streak_start == dt.date(2026, 1, 1)


def test_like_share_by_category(spark):
    rows = [snap(category_id="10", likes="30", dislikes="10"),
            snap(category_id="10", likes="10", dislikes="0"),
            snap(category_id="24", likes="0", dislikes="0"),
            snap(category_id="24", likes="x", dislikes="")]
    got = {r.category_name: r
           for r in reports.like_share_by_category(enriched_of(spark, rows)).collect()}
    music = got["Music"]
    assert (music.likes, music.dislikes, music.like_share, music.num_records) == (40, 10, 0.8, 2)
    assert got["Entertainment"].like_share is None


def test_channel_main_category_ties_by_name(spark):
    rows = [snap(channel_title="c", category_id="10"), snap(channel_title="c", category_id="24"),
            snap(channel_title="c", category_id="99"), snap(channel_title="c", category_id="24"),
            snap(channel_title="c", category_id="10"), snap(channel_title=None, category_id="x")]
    got = {r.channel_title: tuple(r)[1:]
           for r in reports.channel_main_category(enriched_of(spark, rows)).collect()}
    assert got["c"] == (3, "Entertainment", 2, 5)
    assert got[None] == (1, "Other", 1, 1)


def test_video_peak_growth_day(spark):
    rows = [snap(video_id="a", trending_date="26.01.01", views="100"),
            snap(video_id="a", trending_date="26.02.01", views="300"),
            snap(video_id="a", trending_date="26.04.01", views="500"),
            snap(video_id="a", trending_date="26.05.01", views="400"),
            snap(video_id="b", trending_date="26.01.01", views="100"),
            snap(video_id="b", trending_date="26.01.01", views="90"),
            snap(video_id="b", trending_date=None, views="900")]
    got = {r.video_id: tuple(r)[1:]
           for r in history.video_peak_growth_day(
               cleaning.clean_snapshots(raw_rows(spark, rows))).collect()}
    assert got["a"] == (4, dt.date(2026, 1, 2), 200)
    assert got["b"] == (1, None, None)


def test_item_rating_stats(spark):
    from engagelens.operators.ratings import item_rating_stats

    t = dt.datetime(2026, 1, 1)
    later = t + dt.timedelta(days=1)
    rows = [(1, 7, 2.0, t), (1, 7, 4.5, later), (1, 7, 4.5, later),
            (2, 7, 1.0, None), (2, 7, 3.0, t), (3, 7, None, t + dt.timedelta(days=9)),
            (3, 8, 5.0, t), (3, 8, 2.5, t)]
    ratings = spark.createDataFrame(
        rows, "user_id long, item_id long, rating float, rated_at timestamp_ntz"
    )
    got = {r.item_id: tuple(r)[1:] for r in item_rating_stats(ratings).collect()}
    # Item 7: user 1 now rates 4.5, user 2 3.0 (its untimed rating is oldest); user 3's is null.
    assert got[7] == (2, 3.75, 3.0, 4.5, 5)
    assert got[8] == (1, 5.0, 5.0, 5.0, 2)


def test_retitled_videos(spark):
    rows = [snap(video_id="a", trending_date="26.01.01", title="old"),
            snap(video_id="a", trending_date="26.02.01", title="new"),
            snap(video_id="a", trending_date="26.02.01", title="b-side"),
            snap(video_id="a", trending_date="26.03.01", title=None),
            snap(video_id="a", trending_date=None, title="undated"),
            snap(video_id="b", trending_date="26.01.01", title="same"),
            snap(video_id="b", trending_date="26.02.01", title="same")]
    got = [tuple(r) for r in history.retitled_videos(
        cleaning.clean_snapshots(raw_rows(spark, rows))).collect()]
    assert got == [("a", 3, "old", "b-side")]


def test_weekly_category_engagement(spark):
    # 2026-01-04 is a Sunday and 2026-01-05 a Monday.
    rows = [snap(trending_date="26.04.01"), snap(trending_date="26.05.01"),
            snap(trending_date="26.11.01"), snap(trending_date="bad")]
    dated = history.with_trending_day(enriched_of(spark, rows))
    got = {r.week_start: r.num_records
           for r in reports.weekly_category_engagement(dated).collect()}
    assert got == {dt.date(2025, 12, 29): 1, dt.date(2026, 1, 5): 2, None: 1}


def test_top_videos_per_region(spark):
    from engagelens.operators.regions import top_videos_per_region

    union = spark.createDataFrame(
        [("JP", "a", 5), ("JP", "a", 9), ("JP", "b", 9), ("JP", "c", 1), ("JP", None, 9),
         (None, "a", 2), ("KR", "z", 0)],
        "region string, video_id string, views long",
    )
    got = [tuple(r) for r in top_videos_per_region(union, k=3).collect()]
    assert sorted(got, key=repr) == sorted([
        ("JP", 1, "a", 9, 2), ("JP", 2, "b", 9, 1), ("JP", 3, None, 9, 1),
        (None, 1, "a", 2, 1), ("KR", 1, "z", 0, 1),
    ], key=repr)


def test_engagement_by_title_length_groups(spark):
    rows = [snap(title=""), snap(title="x" * 9), snap(title="é" * 10), snap(title="가" * 99),
            snap(title="y" * 100), snap(title="z" * 5000), snap(title=None)]
    got = {r.title_length: r.num_records
           for r in reports.engagement_by_title_length(enriched_of(spark, rows)).collect()}
    assert got == {0: 2, 10: 1, 90: 1, 100: 2, None: 1}


def test_channel_publish_cadence_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    rows, seen = [], {}
    for chan in ("a", "b", None):
        for _ in range(30):
            d = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(200))
            rows.append(snap(channel_title=chan, publish_time=f"{d}T23:59:59.000Z"))
            seen.setdefault(chan, set()).add(d)
    rows += [snap(channel_title="one", publish_time="2026-02-03T00:00:00"),
             snap(channel_title="one", publish_time="2026-02-30T00:00:00"),
             snap(channel_title="a", publish_time="unknown")]
    seen["one"] = {dt.date(2026, 2, 3)}
    want = {}
    for chan, days in seen.items():
        days = sorted(days)
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        want[chan] = (len(days), days[0], days[-1],
                      sum(gaps) / len(gaps) if gaps else None, max(gaps) if gaps else None)
    out = history.channel_publish_cadence(cleaning.clean_snapshots(raw_rows(spark, rows)))
    assert {r.channel_title: tuple(r)[1:] for r in out.collect()} == want


# ---- joins -------------------------------------------------------------------


def viewer_tables(spark):
    viewers = spark.createDataFrame(
        [(1, "u1", "Ann"), (2, "u2", None), (3, "u3", "Cy")],
        "viewer_id long, handle string, display_name string",
    )
    actions = spark.createDataFrame(
        [
            (10, 1, "a", ("watch", "2026-01-01"), dt.datetime(2026, 1, 1)),
            (10, 1, "a", ("watch", "2026-01-01"), dt.datetime(2026, 1, 1)),
            (11, 1, None, None, dt.datetime(2026, 1, 2)),
            (12, None, "b", (" Like", None), dt.datetime(2026, 1, 3)),
            (13, 9, "c", ("share", "2026-01-04"), dt.datetime(2026, 1, 4)),
            (14, 2, "d", ("Watch", "2026-01-05"), dt.datetime(2026, 1, 5)),
        ],
        "action_id long, viewer_id long, video_id string, "
        "detail struct<action: string, day: string>, action_ts timestamp_ntz",
    )
    return viewers, actions


def test_inner_and_left_join(spark):
    viewers, actions = viewer_tables(spark)
    inner = joins.join_viewer_actions_inner(viewers, actions).collect()
    assert sorted(r.action_id for r in inner) == [10, 10, 11, 14]
    left = joins.join_viewer_actions_left(viewers, actions).collect()
    assert sorted((r.viewer_id, r.action_id) for r in left if r.action_id is None) == [(3, None)]
    assert len(left) == 5
    flagged = joins.viewer_activity(viewers, actions).collect()
    assert Counter(r.matched for r in flagged) == Counter({True: 4, False: 1})


def test_orphans_and_summary(spark):
    from engagelens.operators.activity import viewer_activity_summary

    viewers, actions = viewer_tables(spark)
    orphans = joins.orphan_actions(viewers, actions).collect()
    assert [(r.action_id, r.viewer_id) for r in orphans] == [(13, 9)]
    got = {r.viewer_id: r for r in viewer_activity_summary(viewers, actions).collect()}
    assert (got[1].num_actions, got[1].num_watch) == (2, 1)
    assert (got[2].num_actions, got[2].num_watch) == (1, 1)
    assert got[3].num_actions == 0 and got[3].num_like == 0


def test_daily_active_viewers(spark):
    from engagelens.operators.activity import daily_active_viewers

    _, actions = viewer_tables(spark)
    more = spark.createDataFrame(
        [(15, 1, "a", None, dt.datetime(2026, 1, 1, 23, 59)),
         (16, None, "a", None, dt.datetime(2026, 1, 1, 8)),
         (17, 2, "b", None, None)],
        actions.schema,
    )
    got = {r.action_day: (r.num_actions, r.active_viewers)
           for r in daily_active_viewers(actions.unionByName(more)).collect()}
    assert got[dt.date(2026, 1, 1)] == (3, 1)
    assert got[dt.date(2026, 1, 3)] == (1, 0)
    assert got[None] == (1, 1)
    assert sum(n for n, _ in got.values()) == 8


def test_activation_by_join_month(spark):
    from engagelens.operators.activity import activation_by_join_month

    viewers = spark.createDataFrame(
        [(1, dt.datetime(2025, 12, 30, 23)), (2, dt.datetime(2025, 12, 1)),
         (3, dt.datetime(2026, 1, 9)), (4, None), (5, dt.datetime(2026, 1, 2))],
        "viewer_id long, joined_at timestamp_ntz",
    )
    actions = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 2, 1)), (1, dt.datetime(2026, 1, 5)),
         (2, dt.datetime(2025, 11, 30)), (3, None), (4, dt.datetime(2026, 1, 1)),
         (None, dt.datetime(2026, 1, 1)), (9, dt.datetime(2026, 1, 1))],
        "viewer_id long, action_ts timestamp_ntz",
    )
    got = {r.join_month: tuple(r)[1:]
           for r in activation_by_join_month(viewers, actions).collect()}
    # Viewer 1 acts 3 days after joining, viewer 2 a day before; viewer 3 acts untimed.
    assert got[dt.date(2025, 12, 1)] == (2, 2, 1.0)
    assert got[dt.date(2026, 1, 1)] == (2, 1, None)
    assert got[None] == (1, 1, None)


def test_action_arrival_lag(spark):
    from engagelens.operators.activity import action_arrival_lag

    t = dt.datetime(2026, 3, 29, 1, 30)
    rows = [(1, t, t + dt.timedelta(hours=24)), (1, t, t + dt.timedelta(hours=24)),
            (2, t, t + dt.timedelta(hours=24, microseconds=1)),
            (3, t, t + dt.timedelta(days=3)), (4, t, t - dt.timedelta(hours=1)),
            (5, None, t)]
    actions = spark.createDataFrame(
        rows, "action_id long, action_ts timestamp_ntz, ingested_at timestamp_ntz"
    )
    got = {r.action_day: tuple(r)[1:] for r in action_arrival_lag(actions).collect()}
    assert got[dt.date(2026, 3, 29)] == (4, 2, 72.0)
    assert got[None] == (1, 0, None)


def test_video_country_reach(spark):
    from engagelens.operators.activity import video_country_reach

    viewers = spark.createDataFrame(
        [(1, " jp"), (2, "KR"), (3, "JP"), (4, "??"), (5, "KR")],
        "viewer_id long, country string",
    )
    actions = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "a"), (9, "a"), (None, "a"),
         (2, "b"), (5, "b"), (4, "c"), (1, None)],
        "viewer_id long, video_id string",
    )
    got = {r.video_id: tuple(r)[1:] for r in video_country_reach(viewers, actions).collect()}
    assert got == {"a": (4, 2, "JP", 2), "b": (2, 1, "KR", 2), "c": (1, 0, None, None)}


def test_category_lookup_keeps_names_and_rows(spark):
    clean = cleaning.clean_snapshots(
        raw_rows(spark, [snap(category_id="34"), snap(category_id="34"), snap(category_id="x")])
    )
    dim = spark.createDataFrame([(34, "Kids' Corner", False), (1, "A", True)],
                                "category_id int, category_name string, assignable boolean")
    looked_up = joins.category_lookup(clean, dim).collect()
    got = {r.category_id: (r.category_name, r.num_rows) for r in looked_up}
    assert got == {34: ("Kids' Corner", 2), 0: ("Other", 1)}


# ---- quality -----------------------------------------------------------------


def test_quality_counts(spark):
    raw = raw_rows(spark, [snap(title=None), snap(title=""), snap(title=" "), snap(title="ok")])
    assert quality.quality_counts(raw).first() == (4, 2)


def test_duplicate_rows_treat_nulls_as_equal(spark):
    raw = raw_rows(spark, [snap(tags=t) for t in (None, None, None, "x")] + [snap()])
    got = quality.duplicate_rows(raw).collect()
    assert [(r.video_id, r.copies) for r in got] == [("v1", 4)]


def test_validation_reasons(spark):
    raw = raw_rows(
        spark,
        [snap(), snap(views="0"), snap(views="-1", title="", trending_date="x", category_id=None)],
    )
    got = [r.reasons for r in quality.validation_reasons(raw).collect()]
    assert got == [
        [], [], ["bad_category_id", "bad_trending_date", "bad_views", "missing_title"],
    ]


def test_ratings_quality(spark):
    ratings = spark.createDataFrame(
        [
            (1, 5, 4.0, dt.datetime(2026, 1, 1)),
            (1, 5, 4.0, dt.datetime(2026, 1, 1)),
            (1, 5, 2.0, dt.datetime(2026, 1, 2)),
            (2, 5, None, dt.datetime(2026, 1, 3)),
            (2, 6, 3.0, dt.datetime(2026, 1, 4)),
        ],
        "user_id long, item_id long, rating float, rated_at timestamp_ntz",
    )
    assert quality.ratings_quality(ratings).first() == (5, 1, 1, 1, 2, 2)


# ---- sampling and layout -----------------------------------------------------


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), F.lit("x").alias("d"))
    a = {r.k for r in sampling.sample_keyed(df.repartition(1), ["k", "d"], 0.05).collect()}
    b = {r.k for r in sampling.sample_keyed(df.repartition(7), ["k", "d"], 0.05).collect()}
    assert a == b and 150 < len(a) < 350


def test_keyed_split_is_disjoint_and_complete(spark):
    df = spark.range(4000).select(F.col("id").alias("u"), (F.col("id") % 7).alias("i"))
    parts = sampling.split_keyed(df, ["u", "i"], (0.8, 0.2))
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == 4000 and set(counts) == {"train", "test"}
    assert 0.75 < counts["train"] / 4000 < 0.85
    pieces = sampling.split_parts(df, ["u", "i"], (0.8, 0.2))
    assert sum(p.count() for p in pieces) == 4000


def test_seeded_sample_size(spark):
    df = spark.range(100_000)
    n = sampling.sample_seeded(df, 0.01, 42).count()
    assert abs(n - 1000) <= 5 * (0.0099 * 100_000) ** 0.5


def test_publish_day_ignores_the_session_time_zone(spark):
    # Samoa skipped this Friday when it moved across the date line.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    try:
        day = spark.sql("SELECT TIMESTAMP_NTZ '2011-12-30 12:00:00' AS t").select(parsing.publish_day("t"))
        assert day.first()[0] == "Fri"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_titles_do_not_make_a_video_retitled(spark):
    rows = [("a", "26.01.01", ""), ("a", "26.02.01", "x"), ("b", "26.01.01", "x"), ("b", "26.02.01", "y")]
    clean = spark.createDataFrame(rows, "video_id string, trending_date string, title string")
    assert [r.video_id for r in history.retitled_videos(clean).collect()] == ["b"]


# ---- CSV ---------------------------------------------------------------------


def test_report_csv_round_trip(spark, scratch):
    # Made-up titles with the characters that break naive CSV writers.
    titles = ['say "hi", ok', "  padded  ", "back\\slash", "line\nbreak", "crlf\r\nend", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string")
    write_report(df, f"{scratch}/r.csv", order=[F.asc("id")])
    back = read_report(spark, f"{scratch}/r.csv", df.schema)
    assert [r.title for r in back.orderBy("id").collect()] == titles[:-2] + [None, None]
    parts = [p for p in __import__("os").listdir(f"{scratch}/r.csv") if p.startswith("part-")]
    assert len(parts) == 1


def test_write_report_limits_the_rows_of_each_file(spark, scratch):
    df = spark.range(25).selectExpr("id", "concat('line\\nbreak ', id) AS title").coalesce(1)
    write_report(df, f"{scratch}/parts.csv", single_file=False, rows_per_file=10)
    back = read_report(spark, f"{scratch}/parts.csv", df.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(back.collect()) == df.collect()


def test_read_csv_is_permissive(spark, scratch):
    path = f"{scratch}/raw.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('a,b,c\n1,"x, ""y""\nz",3\n4,5\n6,7,8,9\n"",,\n')
    rows = read_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("1", 'x, "y"\nz', "3"), ("4", "5", None), ("6", "7", "8"), (None, None, None),
    ]


def test_left_join_skewed_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (4, "d")], "k long, l string")
    right = spark.createDataFrame(
        [(1, "x"), (1, "x"), (1, "y"), (3, "z"), (None, "n")], "k long, r string"
    )
    got = joins.left_join_skewed(left, right, "k")
    want = left.join(right, "k", "left")
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_ranked_orders_ties_nulls_last(spark):
    df = spark.createDataFrame([("b", 2), (None, 2), ("a", 2), ("c", 5)], "k string, n int")
    assert [r.k for r in reports.ranked(df, "n", ["k"]).collect()] == ["c", "a", "b", None]
