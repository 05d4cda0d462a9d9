"""States, visits, cohorts and forecasts over time, on small made-up rows and by brute force."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from engagelens.operators import activity, features, forecast, history, regions, reports, series, timeline

CLEAN = (
    "video_id string, trending_date string, title string, channel_title string, category_id int, "
    "publish_time timestamp_ntz, views long, likes long, dislikes long, comment_count long"
)
ACTIONS = "action_id long, viewer_id long, video_id string, action_ts timestamp_ntz"
START = dt.datetime(2026, 3, 1)


def snapshot(video, day, title="t", views=10, likes=1):
    return (video, f"26.{day:02d}.03", title, "c", 1, None, views, likes, 0, 0)


def test_popular_video_gets_the_last_earlier_state(spark):
    # Half of all actions are on one video; some videos are null or unknown.
    draw = random.Random(1)
    states = {("hot", d): 100 + d for d in (2, 3, 7)} | {("cold", 5): 5}
    rows = [snapshot(v, d, views=n) for (v, d), n in states.items()]
    rows += [snapshot("hot", 3, views=1), rows[0], ("hot", "no day", "t", "c", 1, None, 999, 0, 0, 0)]
    videos = ["hot"] * 4 + ["cold", "HOT", None]
    actions = [
        (i, i % 5 or None, draw.choice(videos), START + dt.timedelta(hours=draw.randrange(240)))
        for i in range(300)
    ]
    got = timeline.actions_with_video_state(
        spark.createDataFrame(actions + actions[:50], ACTIONS), spark.createDataFrame(rows, CLEAN)
    ).collect()
    assert len(got) == len(actions)
    by_id = {row.action_id: row for row in got}
    for i, viewer, video, ts in actions:
        row = by_id[i]
        day = max((d for v, d in states if v == video and d < ts.day), default=None)
        assert (row.viewer_id, row.video_id, row.action_ts) == (viewer, video, ts)
        assert row.views == states.get((video, day))
        assert row.days_old == (ts.day - day if day else None)


def test_history_starts_a_version_at_each_change(spark):
    titles = {1: "a", 2: "a", 4: "b", 5: None, 6: None, 9: "a"}
    rows = [snapshot("v", d, t) for d, t in titles.items()] + [snapshot("v", 2, "lost", views=1)]
    got = timeline.video_history(spark.createDataFrame(rows, CLEAN)).orderBy("version").collect()
    days = [(row.title, row.valid_from.day, row.valid_to and row.valid_to.day, row.num_days) for row in got]
    assert days == [("a", 1, 3, 2), ("b", 4, 4, 1), (None, 5, 8, 2), ("a", 9, None, 1)]


def test_visits_equal_a_plain_loop(spark):
    # One viewer acts all the time, so that visits run over hours and midnight.
    draw = random.Random(2)
    minutes = [draw.randrange(6000) for _ in range(500)] + [0, 30, 61, 91, 91]
    actions = [(i, 1 if i % 3 else i % 7 + 2, draw.choice("ab") if i % 5 else None, START + dt.timedelta(minutes=m))
               for i, m in enumerate(minutes)]
    table = spark.createDataFrame([*actions, *actions[:99], (9999, None, "a", START)], ACTIONS)
    want = []
    for viewer in {row[1] for row in actions}:
        visit = []
        for _, _, video, ts in sorted((a for a in actions if a[1] == viewer), key=lambda a: a[3]):
            if visit and ts - visit[-1][0] > dt.timedelta(minutes=30):
                want.append((viewer, visit))
                visit = []
            visit.append((ts, video))
        want.append((viewer, visit))
    want = [(v, x[0][0], x[-1][0], len(x), len({y for _, y in x} - {None})) for v, x in want]
    assert sorted(map(tuple, activity.viewer_sessions(table).collect())) == sorted(want)


def test_retention_may_rise_again(spark):
    def act(viewer, month):
        return (viewer * 100 + month, viewer, "v", dt.datetime(2026, month, 28))

    rows = [act(1, 1), act(1, 3), act(2, 1), act(2, 3), act(2, 3), act(3, 2), act(4, 1), act(4, 2)]
    got = activity.viewer_retention(spark.createDataFrame(rows, ACTIONS)).collect()
    counts = {(r.cohort_month.month, r.months_since): (r.cohort_viewers, r.active_viewers) for r in got}
    assert counts == {(1, 0): (3, 3), (1, 1): (3, 1), (1, 2): (3, 2), (2, 0): (1, 1)}
    assert all(r.retention == r.active_viewers / r.cohort_viewers for r in got)


def test_forecast_learns_from_earlier_days_only(spark):
    # Each video grows by a factor of its own; one counter was misread.
    draw = random.Random(3)
    rows = []
    for video in range(40):
        factor, start = draw.uniform(1.05, 1.6), draw.randrange(15)
        rows += [(f"v{video}", dt.date(2026, 3, 1 + start + d), int(2000 * factor**d)) for d in range(12)]
    rows[5] = (*rows[5][:2], 10**12)
    dated = spark.createDataFrame(rows, "video_id string, trending_day date, views long")
    train, test = forecast.train_and_test(forecast.growth_cases(dated))
    assert train.agg(F.max("trending_day")).first()[0] < test.agg(F.min("trending_day")).first()[0]
    predicted = forecast.forecast_views(train, test)
    error = forecast.forecast_errors(predicted).first()
    assert error.error < 0.3 * error.error_unchanged
    assert predicted.where("predicted_views is null or predicted_views <= 0").count() == 0
    # A later row changes no feature of the days before it.
    known = forecast.growth_cases(dated.where("trending_day < '2026-03-20'")).drop("next_views")
    later = forecast.growth_cases(dated).where("trending_day < '2026-03-20'").drop("next_views")
    assert known.exceptAll(later).count() == 0


def test_largest_counters_do_not_end_a_report(spark):
    row = snapshot("v", 1, views=5000, likes=2**63 - 1)[:-1] + (1,)
    clean = spark.createDataFrame([row, row, snapshot("w", 1, views=2**63 - 1)] * 2, CLEAN)
    enriched = features.enrich_snapshots(clean)
    assert enriched.where("video_id = 'v'").select("engagement").first()[0] is None
    (report,) = reports.top_categories(enriched).collect()
    assert report.total_views is None and report.num_records == 6
    assert math.isclose(report.avg_engagement_rate, 1 / (2**63 - 1))
    assert reports.top_channels(enriched).count() == history.channel_stats_dedup(clean).count() == 1


def test_repaired_counters_equal_a_plain_loop(spark):
    # Made-up counters, many of them unreadable, on days with gaps; ids differ in case only.
    draw = random.Random(4)
    texts = ["", "x", None, "-1", str(2**63), "0", str(2**63 - 1), "12\n"]
    rows = []
    for video in ("a", "A", None):
        for day in draw.sample(range(1, 29), 9):
            counters = [draw.choice(texts) if draw.random() < 0.6 else str(draw.randrange(10**18)) for _ in range(4)]
            rows.append((video, f"26.{day:02d}.03", *counters))
    table = [*rows, *rows[:5], ("a", "no day", *["5"] * 4)]
    names = "video_id string, trending_date string, views string, likes string, dislikes string, comment_count string"
    got = {(r[0], r[1].day): r[2:] for r in series.repaired_counters(spark.createDataFrame(table, names)).collect()}
    want = {}
    for video in ("a", "A", None):
        days = {int(r[1][3:5]): r[2:] for r in rows if r[0] == video}
        for day in range(min(days), max(days) + 1):
            values, read = [], 0
            for i in range(4):
                known = {d: int(x[i]) for d, x in days.items() if (x[i] or "").strip().isdigit() and int(x[i]) < 2**63}
                read += day in known
                a, b = max((d for d in known if d <= day), default=None), min((d for d in known if d >= day), default=None)
                if a is None or b is None or a == b:
                    values.append(known.get(b if a is None else a))
                else:
                    values.append((known[a] * (b - day) + known[b] * (day - a)) // (b - a))
            want[video, day] = (*values, read)
    assert got == want


def test_rolling_viewers_and_next_videos_equal_plain_loops(spark):
    # Viewer 1 has most of the actions; some days have none.
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2, 3, 4, None]), draw.choice(["a", "b", "c", "A", None]),
             START + dt.timedelta(days=draw.choice([0, 1, 2, 9, 45, 46]), minutes=draw.randrange(1440)),
             (draw.choice([" Watch", "watch", "like"]),)) for i in range(400)]
    table = spark.createDataFrame(rows + rows[:80], ACTIONS + ", detail struct<action: string>")
    active = {(r[1], r[3].date()) for r in rows if r[1]}
    got = activity.rolling_active_viewers(table).orderBy("day").collect()
    assert [r.day for r in got] == [START.date() + dt.timedelta(days=d) for d in range(47)]
    for row in got:
        counts = [len({v for v, d in active if 0 <= (row.day - d).days < n}) for n in (1, 7, 28)]
        assert list(row[1:4]) == counts and row.stickiness == (counts[0] / counts[2] if counts[2] else None)

    steps = []
    for viewer in (1, 2, 3, 4):
        seen = [r for r in rows if r[1] == viewer and r[2] and r[4][0].strip().lower() == "watch"]
        seen = [r[2] for r in sorted(seen, key=lambda r: (r[3], r[0]))]
        steps += [(a, b, viewer) for a, b in zip(seen, seen[1:], strict=False) if a != b]
    got = activity.next_videos(table, 2).collect()
    assert len(got) == 8
    for video in "abcA":
        pairs = {b: [x for x in steps if x[:2] == (video, b)] for b in "abcA" if b != video}
        order = sorted(pairs, key=lambda b: (-len({x[2] for x in pairs[b]}), -len(pairs[b]), b))
        top = sorted((r for r in got if r.video_id == video), key=lambda r: r.rank)
        assert [(r.rank, r.next_video_id, r.num_steps) for r in top] == [
            (i + 1, b, len(pairs[b])) for i, b in enumerate(order[:2])
        ]
        assert all(math.isclose(r.share, r.num_steps / sum(map(len, pairs.values()))) for r in top)


def test_cube_tells_unknown_regions_from_totals(spark):
    rows = [("v", "26.01.03", None, 1, 2000, 10, 10), ("v", "26.01.03", "DE", 1, 2**63 - 1, 2**63 - 1, 1)]
    names = "video_id string, trending_date string, region string, category_id int, views long, likes long, comment_count long"
    table = spark.createDataFrame(rows * 2, names)
    got = regions.trending_cube(table).where("not all_categories and not all_months").collect()
    counts = {(r.region, r.all_regions): (r.num_rows, r.num_videos, int(r.total_views)) for r in got}
    assert counts == {
        (None, False): (2, 1, 4000),
        ("DE", False): (2, 1, 2**64 - 2),
        (None, True): (4, 1, 2**64 + 3998),
    }
    assert regions.trending_cube(table.limit(0)).count() == 0
