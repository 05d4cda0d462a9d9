"""Sampling, layout, reuse and storage round trips of the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import materialize, reports, sampling
from engagelens.plans.jobs import input_fingerprint, run_cached_reports
from engagelens.plans.snapshots import clean, enriched, raw_snapshots
from engagelens.plans.sql import bucket_sql
from engagelens.runtime import run_dir, stable_dir
from engagelens.sources.csv import read_report, write_report
from engagelens.sources.parquet import read_written, write_table


def sample_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% of raw rows, keyed on video id and trending date."""
    raw = raw_snapshots(spark, data_dir)
    return sampling.sample_keyed(raw, ["video_id", "trending_date"], 0.01, 42)


SAMPLE_KEYED_SQL = f"""
SELECT * FROM video_snapshots
WHERE {bucket_sql("video_id || ':' || COALESCE(trending_date, '')")} < 100
"""


def sample_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli 1% sample of cleaned rows."""
    return sampling.sample_seeded(clean(spark, data_dir), 0.01, 42)


def repartition_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows spread evenly over 8 partitions."""
    return materialize.repartition_evenly(clean(spark, data_dir), 8)


def cache_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows, kept (memory, spilling to disk) while the reports are written.

    The reports read the kept copy, which is released when the job ends; the output
    is the enriched rows, unchanged.
    """
    return run_cached_reports(enriched(spark, data_dir), run_dir(spark, "cached_reports")).output


def checkpoint_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows saved to the shared folder and read from there, also by a restarted job."""
    path = stable_dir(spark, "checkpointed_snapshots", input_fingerprint(raw_snapshots(spark, data_dir)))
    return materialize.saved_copy(clean(spark, data_dir), path)[0]


def write_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows written as an unpartitioned Parquet table and read back."""
    path = f"{run_dir(spark, 'cleaned_table')}/cleaned.parquet"
    write_table(enriched(spark, data_dir), path)
    return read_written(spark, path)


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-videos report written as one headed CSV file and read back."""
    report = reports.top_videos(enriched(spark, data_dir))
    path = f"{run_dir(spark, 'report_csv')}/top_videos.csv"
    write_report(report, path)
    return read_report(spark, path, report.schema)
