"""Whole batch jobs: outputs written, replaced, read back, and the figures they report."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from engagelens.operators import cleaning, features, quality, reports
from engagelens.plans import jobs, layout
from engagelens.schema import SNAPSHOT_COLUMNS


def raw(spark, data_root, folder="sf0.001"):
    return spark.read.parquet(f"{data_root}/{folder}/video_snapshots.parquet")


def part_files(path):
    return [p for p in os.listdir(path) if p.startswith("part-")]


def counts_of(run):
    return {r.output: r.num_rows for r in run.output.collect()}


def test_report_files_are_sorted_with_query_columns(spark, data_root, scratch):
    jobs.run_engagement_report(spark, raw(spark, data_root), scratch)
    folder = f"{scratch}/trending_keywords.csv"
    with open(f"{folder}/{part_files(folder)[0]}", encoding="utf-8", newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["token", "freq"]
    pairs = [(-int(freq), token) for token, freq in rows[1:]]
    assert pairs == sorted(pairs)
    folder = f"{scratch}/top_categories.csv"
    with open(f"{folder}/{part_files(folder)[0]}", encoding="utf-8", newline="") as f:
        header = next(csv.reader(f))
    assert header == ["category_name", "avg_engagement_rate", "total_views", "num_records"]


def test_category_lookup_quality_reports_bad_titles(spark, data_root):
    clean = cleaning.clean_snapshots(raw(spark, data_root))
    run = jobs.run_category_lookup_quality(clean)
    counts = quality.quality_counts(raw(spark, data_root)).first()
    assert (run.report["num_rows"], run.report["bad_rows"]) == tuple(counts)
    assert run.output.count() == clean.select("category_id").distinct().count()


def test_materialize_reuses_its_copy(spark, data_root, scratch):
    clean = cleaning.clean_snapshots(raw(spark, data_root))
    first = jobs.run_materialize(clean, f"{scratch}/copy")
    second = jobs.run_materialize(clean, f"{scratch}/copy")
    assert (first.report["reused"], second.report["reused"]) == (False, True)
    assert first.report["num_rows"] == second.report["num_rows"] == clean.count()
    (copy,) = (p for p in os.listdir(f"{scratch}/copy") if p.startswith("copy-"))
    assert len(part_files(f"{scratch}/copy/{copy}")) == 8
    a = sorted(map(repr, first.output.collect()))
    b = sorted(map(repr, clean.collect()))
    assert a == b


def test_sample_job_reports_size(spark, data_root):
    clean = cleaning.clean_snapshots(raw(spark, data_root, "sf0.1"))
    run = jobs.run_sample_snapshots(clean)
    n = clean.count()
    assert abs(run.report["sample_rows"] - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5
    assert run.output.count() == clean.where(F.col("views") >= 1000).count()


def test_validation_writes_both_tables(spark, data_root, scratch):
    source = raw(spark, data_root)
    run = jobs.run_validation(source, scratch)
    valid = run.output.where("valid").count()
    assert run.report == {"valid_rows": valid, "quarantined_rows": source.count() - valid}
    quarantine = spark.read.parquet(f"{scratch}/quarantine.parquet")
    assert "reasons" in quarantine.columns
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    cleaned = spark.read.parquet(f"{scratch}/cleaned.parquet")
    assert dict(cleaned.dtypes)["views"] == "bigint"


def test_als_job_reports_rmse(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/sf0.01/video_ratings.parquet")
    run = jobs.run_als_recommendation(ratings)
    assert run.report["n"] > 0 and run.report["rmse"] > 0
    recs = run.output
    assert recs.groupBy("user_id").count().where("count != 2").count() == 0


def test_reports_read_only_their_columns(spark, data_root, scratch):
    jobs.run_engagement_report(spark, raw(spark, data_root), scratch)
    kept = spark.read.parquet(f"{scratch}/cleaned.parquet")
    from plan_text import plan_text

    text = plan_text(reports.top_categories(kept))
    assert "ReadSchema: struct<views:bigint,engagement_rate:double,category_name:string>" in text


def test_replaced_export_is_materialized_again(spark, scratch):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))
    path = f"{scratch}/video_snapshots.parquet"
    for n in (3, 8):
        rows = spark.range(n).select(F.col("id").cast("string").alias("video_id"))
        export = raw.unionByName(rows, allowMissingColumns=True)
        export.coalesce(1).write.mode("overwrite").parquet(path)
        assert jobs.materialize_snapshots_job(spark, scratch).count() == n
        assert layout.checkpoint_snapshots(spark, scratch).count() == n
