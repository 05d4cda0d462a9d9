"""Streaming jobs over files the test writes itself, compared with the batch operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from engagelens.operators import cleaning, features, history, reports
from engagelens.schema import SNAPSHOT_COLUMNS, SNAPSHOT_TEXT_SCHEMA
from engagelens.streaming import jobs


def write_files(spark, df, source, files):
    """Write ``df`` as ``files`` Parquet files arriving one after another in ``source``."""
    os.makedirs(source, exist_ok=True)
    start = len(os.listdir(source))
    ids = df.withColumn("_n", F.monotonically_increasing_id())
    for i in range(files):
        part = ids.where(F.col("_n") % files == i).drop("_n")
        tmp = f"{source}/../staging-{start + i}"
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        (name,) = [p for p in os.listdir(tmp) if p.startswith("part-")]
        os.replace(f"{tmp}/{name}", f"{source}/{start + i:04d}.parquet")


def snapshots(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/video_snapshots.parquet")
    return raw.select(*SNAPSHOT_COLUMNS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) < 1e-12
            else:
                assert u == v


def test_category_report_survives_restart(spark, data_root, scratch):
    raw = snapshots(spark, data_root)
    source, work = f"{scratch}/in", f"{scratch}/work"
    write_files(spark, raw.where(F.col("video_id") < "M"), source, 3)
    jobs.run_category_report(spark, source, work, compact_every=2)
    write_files(spark, raw.where(~(F.col("video_id") < "M")), source, 2)
    got = jobs.run_category_report(spark, source, work, compact_every=2)
    want = reports.top_categories(features.enrich_snapshots(cleaning.clean_snapshots(raw)))
    close(rows(got), rows(want))


def test_clean_stream_is_exactly_once_across_restart(spark, data_root, scratch):
    raw = snapshots(spark, data_root)
    source, work = f"{scratch}/in", f"{scratch}/work"
    write_files(spark, raw.where(F.col("views").isNull() | (F.col("views") < "5")), source, 2)
    jobs.run_clean_stream(spark, source, work)
    jobs.run_clean_stream(spark, source, work)
    write_files(spark, raw.where(~(F.col("views").isNull() | (F.col("views") < "5"))), source, 2)
    table = jobs.run_clean_stream(spark, source, work)
    assert rows(table) == rows(cleaning.clean_snapshots(raw))


def test_viewer_action_counts_drop_redeliveries(spark, data_root, scratch):
    actions = spark.read.parquet(f"{data_root}/odd/viewer_actions.parquet")
    source = f"{scratch}/in"
    write_files(spark, actions, source, 3)
    got = jobs.run_viewer_action_counts(spark, source, f"{scratch}/work")
    kind = F.lower(F.regexp_replace("detail.action", r"^\s+|\s+$", ""))
    want = actions.groupBy(F.to_date("action_ts").alias("day"), kind.alias("kind")).agg(
        F.count_distinct("action_id").alias("num_actions")
    )
    assert rows(got) == rows(want)


def test_action_arrival_lag_stream_equals_batch(spark, data_root, scratch):
    from engagelens.operators.activity import action_arrival_lag

    actions = spark.read.parquet(f"{data_root}/odd/viewer_actions.parquet")
    source, work = f"{scratch}/in", f"{scratch}/work"
    write_files(spark, actions, source, 3)
    got = jobs.run_action_arrival_lag(spark, source, work)
    assert rows(got) == rows(action_arrival_lag(actions))


def test_upsert_latest_is_idempotent(spark, data_root, scratch):
    raw = snapshots(spark, data_root)
    source, work = f"{scratch}/in", f"{scratch}/work"
    write_files(spark, raw, source, 3)
    got = jobs.run_upsert_latest(spark, source, work)
    want = history.latest_snapshot_per_video(cleaning.clean_snapshots(raw))
    assert rows(got) == rows(want)
    # Merging the last batch again must leave the table as it is.
    merge = jobs.LatestVideoMerge(f"{work}/latest_video_stats/table")
    last = spark.read.schema(SNAPSHOT_TEXT_SCHEMA).parquet(f"{source}/0002.parquet")
    merge(last, 2)
    assert rows(merge.current(spark).select(*history.LATEST_COLUMNS)) == rows(want)


def test_clean_stream_stopped_while_running(spark, data_root, scratch):
    import time

    raw = snapshots(spark, data_root)
    source, work = f"{scratch}/in", f"{scratch}/work"
    write_files(spark, raw, source, 6)
    base = f"{work}/clean_stream"
    query = jobs.start_clean_stream(
        spark, source, f"{base}/table", f"{base}/_checkpoint", available_now=False
    )
    deadline = time.time() + 120
    def batches_done():
        progress = query.lastProgress
        return progress is not None and progress["batchId"] >= 1

    while time.time() < deadline and not batches_done():
        time.sleep(0.2)
    query.stop()
    table = jobs.run_clean_stream(spark, source, work)
    assert rows(table) == rows(cleaning.clean_snapshots(raw))


def test_clean_stream_reads_csv_exports(spark, data_root, scratch):
    from engagelens.sources.csv import write_report

    raw = snapshots(spark, data_root)
    source, work = f"{scratch}/in", f"{scratch}/work"
    os.makedirs(source)
    ids = raw.withColumn("_n", F.monotonically_increasing_id())
    for i in range(3):
        folder = f"{scratch}/csv-{i}"
        write_report(ids.where(F.col("_n") % 3 == i).drop("_n"), folder)
        (name,) = [p for p in os.listdir(folder) if p.startswith("part-")]
        os.replace(f"{folder}/{name}", f"{source}/{i:04d}.csv")
    table = jobs.run_clean_stream(spark, source, work, fmt="csv")
    # A CSV file cannot tell an empty text from a missing one, so both read as null.
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS]
    want = cleaning.clean_snapshots(raw.select(*blank))
    assert rows(table) == rows(want)


def test_daily_active_viewers_stream_equals_batch(spark, data_root, scratch):
    actions = spark.read.parquet(f"{data_root}/odd/viewer_actions.parquet")
    want = actions.groupBy(F.to_date("action_ts").alias("day")).agg(
        F.count_distinct("action_id").alias("num_actions"),
        F.count_distinct("viewer_id").alias("num_viewers"),
    )
    source = f"{scratch}/in"
    write_files(spark, actions.where("viewer_id % 2 = 0"), source, 2)
    jobs.run_daily_active_viewers(spark, source, f"{scratch}/resumed", compact_every=2)
    write_files(spark, actions.where("viewer_id % 2 = 0 is not true"), source, 2)
    for work, files in (("resumed", 1), ("at-once", 3)):
        got = jobs.run_daily_active_viewers(spark, source, f"{scratch}/{work}", files)
        assert rows(got) == rows(want)


def files_of(table):
    return {
        os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names if name.startswith("part-")
    }


def test_daily_load_writes_only_its_days(spark, data_root, scratch):
    from engagelens.operators import regions

    main = cleaning.clean_snapshots(snapshots(spark, data_root))
    other = cleaning.clean_snapshots(spark.read.parquet(f"{data_root}/odd/regional_snapshots.parquet"))
    both = regions.daily_rows(main, other).where("trending_day is null or trending_day < '2025-12-01'")
    late = both.where("trending_day = '2025-11-20' or (trending_day is null and views > 50000)")
    load = jobs.DailyTableLoad(scratch)
    load(both.exceptAll(late), 0)
    before = files_of(load.table.path)
    load(late, 1)
    after = files_of(load.table.path)
    assert before <= after
    assert after - before and all("trending_day=2025-11-20" in name for name in after - before)

    dated = both.where("trending_day is not null")
    columns = regions.DAILY_COLUMNS
    want = rows(regions.best_per_day(dated).select(*columns))
    for again in (None, (late, 1), (late, 2), (both, 3)):
        if again:
            load(*again)
        assert rows(load.table.current(spark).select(*columns)) == want
    assert load.rejects(spark).where("views > 50000").count() > 0


def test_best_row_of_a_day(spark):
    from engagelens.operators.regions import DAILY_COLUMNS, best_per_day

    schema = "export string, region string, video_id string, trending_day string, views long, likes long, comment_count long"
    schema += ", title string" + "".join(f", {c} string" for c in DAILY_COLUMNS[8:])
    key, rest = ("main", None, "v", "d"), ("x",) * 8
    data = [(5, 9, 9, "a"), (7, 1, 1, None), (7, 1, 2, None), (7, 1, 2, "b"), (7, 1, 2, "a"), (7, 1, 2, "a")]
    df = spark.createDataFrame([(*key, *row, *rest) for row in data], schema)
    assert [tuple(row) for row in best_per_day(df).collect()] == [(*key, 7, 1, 2, "a", *rest)]
