"""Properties that tie operators together, plan shapes, and a dirty CSV end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plan_text import plan_text

from engagelens.functions.categories import DEFAULT_CATEGORY_NAMES
from engagelens.operators import cleaning, features, joins, reports
from engagelens.plans import jobs, snapshots
from engagelens.sources.csv import read_csv


def test_category_counts_add_up(spark, data_root):
    enriched = snapshots.enriched(spark, f"{data_root}/odd")
    total = reports.top_categories(enriched).agg(F.sum("num_records")).first()[0]
    assert total == enriched.count()
    hours = reports.best_hours(enriched).count()
    assert hours <= 25


def test_fixed_map_equals_lookup_with_same_table(spark, data_root):
    clean = snapshots.clean(spark, f"{data_root}/odd")
    dim = spark.createDataFrame(
        list(DEFAULT_CATEGORY_NAMES.items()), "category_id int, category_name string"
    )
    rows = joins.category_lookup(clean, dim).collect()
    looked_up = {r.category_id: r.category_name for r in rows}
    labelled = {
        r.category_id: r.category_name
        for r in features.category_labels(clean.select("category_id").distinct()).collect()
    }
    assert looked_up == labelled


def test_category_lookup_broadcasts_the_dimension(spark, data_root):
    df = snapshots.category_lookup(spark, f"{data_root}/sf0.001")
    assert "BroadcastHashJoin" in plan_text(df)


def test_cleaning_reads_only_used_columns(spark, data_root):
    df = reports.top_categories(snapshots.enriched(spark, f"{data_root}/sf0.001"))
    text = plan_text(df)
    schema = "struct<category_id:string,views:string,likes:string,comment_count:string>"
    assert f"ReadSchema: {schema}" in text


def test_dirty_csv_end_to_end(spark, scratch):
    # A made-up export with the dirt real ones carry: quoted commas and quotes,
    # a line break inside a title, bad counters and times, a short row.
    header = (
        "video_id,trending_date,title,channel_title,category_id,publish_time,tags,views,"
        "likes,dislikes,comment_count,thumbnail_link,comments_disabled,ratings_disabled,"
        "video_error_or_removed,description\n"
    )
    lines = [
        'a1,26.16.04,"Hello, ""world""",Chan A,10,2026-01-15T17:13:01.000Z,"""x""",5000,100,1,10,,False,False,False,"multi\nline"\n',
        'a1,26.17.04,Hello again,Chan A,10,2026-01-15T17:13:01.000Z,[none],6000,120,1,12,,,maybe,False,\n',
        'b2,26.17.04,"line\nbreak title",Chan B,n/a,unknown,[none],-5,1.5,0,3,,True,False,False,\n',
        'c3,26.18.04,Short row,Chan C,24,2026-1-5 1:00:00,[none],2000\n',
    ]
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "".join(lines))
    raw = read_csv(spark, path)
    assert raw.count() == 4
    out_dir = f"{scratch}/out"
    run = jobs.run_engagement_report(spark, raw, out_dir)
    counts = {r.output: r.num_rows for r in run.output.collect()}
    assert counts["cleaned"] == 3
    assert counts["top_videos"] == 3
    assert counts["top_channels"] == 2
    table = spark.read.parquet(f"{out_dir}/cleaned.parquet")
    titles = sorted(r.title for r in table.collect())
    assert titles == ["Hello again", 'Hello, "world"', "Short row"]
    short = table.where(F.col("video_id") == "c3").first()
    assert (short.likes, short.publish_time, short.comments_disabled) == (0, None, "False")
    assert sorted(os.listdir(out_dir)) == [
        "best_hours.csv", "cleaned.parquet", "top_categories.csv", "top_channels.csv",
        "top_videos.csv", "trending_keywords.csv",
    ]
    clean = cleaning.clean_snapshots(raw)
    assert clean.where(F.col("video_id") == "b2").first().views == 0


def test_skew_safe_plan_shapes(spark, data_root):
    from engagelens.plans import regions, viewers

    path = f"{data_root}/sf0.001"
    latest = plan_text(reports_plan(spark, path, "latest_snapshot_per_video"))
    assert "partial_min" in latest
    days = plan_text(reports_plan(spark, path, "days_trending_per_video"))
    assert days.count("partial_") >= 2
    left = plan_text(viewers.join_viewer_actions_left(spark, path))
    assert "LeftAnti" in left and "Inner" in left
    dups = plan_text(snapshots.duplicate_snapshot_report(spark, path))
    assert "partial_count" in dups and "Join" not in dups
    assert dups.count("ReadSchema") == 1
    union = plan_text(regions.union_regional_exports(spark, path))
    assert "Exchange" not in union


def reports_plan(spark, path, name):
    from engagelens.plans import reports as report_plans

    return getattr(report_plans, name)(spark, path)


def test_hot_video_holding_a_third_of_rows(spark):
    from engagelens.operators import history
    from engagelens.schema import SNAPSHOT_COLUMNS

    rows = []
    for i in range(600):
        hot = i % 3 == 0
        video = "hot" if hot else f"v{i}"
        day = f"26.{(i % 28) + 1:02d}.{(i % 12) + 1:02d}"
        rows.append({"video_id": video, "trending_date": day, "title": f"t{i % 7}",
                     "channel_title": "c", "views": str(1000 + i), "likes": str(i),
                     "comment_count": "1"})
    data = [tuple(r.get(c) for c in SNAPSHOT_COLUMNS) for r in rows]
    raw = spark.createDataFrame(data, ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))
    clean = cleaning.clean_snapshots(raw.repartition(7))
    latest = {r.video_id: r for r in history.latest_snapshot_per_video(clean).collect()}
    hot = [r for r in rows if r["video_id"] == "hot"]

    def day_of(r):
        yy, dd, mm = r["trending_date"].split(".")
        return (int(mm), int(dd))

    best = max(hot, key=lambda r: (day_of(r), int(r["views"])))
    assert latest["hot"].views == int(best["views"])
    assert latest["hot"].num_snapshots == 200
    growth = history.video_daily_growth(clean).where(F.col("video_id") == "hot").count()
    assert growth == len({day_of(r) for r in hot})
