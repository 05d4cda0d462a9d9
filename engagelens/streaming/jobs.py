"""Structured Streaming versions of the snapshot and action reports.

Each report is the batch operator applied to a stream: cleaning and enrichment are
projections and filters, the aggregates are Spark's stateful streaming aggregates,
and results go to an exactly-once sink (see ``sinks``). No watermark is set where
rows may arrive arbitrarily late and must still count: the state then holds one
entry per group key, which Spark keeps in its checkpointed state store. Every job
takes its checkpoint folder as an argument, so a restarted job resumes from the
last committed batch and neither loses nor repeats input.

The ``run_*`` functions start a job over the files present in a folder, wait until
they are processed (``availableNow``) and return the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from engagelens.operators import activity, cleaning, features, history, keywords, regions
from engagelens.operators.activity import action_kind
from engagelens.operators.materialize import kept
from engagelens.schema import REGIONAL_COLUMNS, text_schema
from engagelens.sources.days import DayTable
from engagelens.streaming import sinks
from engagelens.streaming.sources import read_action_stream, read_file_stream, read_snapshot_stream


def category_report(raw_stream: DataFrame) -> DataFrame:
    """Running per-category mean engagement rate, total views and rows."""
    enriched = features.enrich_snapshots(cleaning.clean_snapshots(raw_stream))
    return enriched.groupBy("category_name").agg(
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.try_sum("views").alias("total_views"),
        F.count(F.lit(1)).alias("num_records"),
    )


def keyword_counts(raw_stream: DataFrame) -> DataFrame:
    """Running ASCII title-keyword counts over enriched rows."""
    enriched = features.enrich_snapshots(cleaning.clean_snapshots(raw_stream))
    return keywords.keyword_counts(enriched)


def trending_pairs(raw_stream: DataFrame) -> DataFrame:
    """Running rows per (trending day, video); late rows update their own day."""
    dated = history.with_trending_day(cleaning.clean_snapshots(raw_stream))
    return dated.groupBy("trending_day", "video_id").agg(F.count(F.lit(1)).alias("num_rows"))


def daily_trending_counts(pairs: DataFrame) -> DataFrame:
    """Per trending day (null included): rows and distinct videos, from the pair table."""
    return pairs.groupBy("trending_day").agg(
        F.sum("num_rows").alias("num_rows"), F.count(F.lit(1)).alias("num_videos")
    )


def viewer_action_counts(action_stream: DataFrame) -> DataFrame:
    """Running distinct actions per event day and kind; redeliveries count once.

    Every action id seen is remembered, which is exact however late a copy arrives.
    """
    distinct = action_stream.dropDuplicates(["action_id"])
    return distinct.groupBy(
        F.to_date("action_ts").alias("day"), action_kind().alias("kind")
    ).agg(F.count(F.lit(1)).alias("num_actions"))


# Every this many epochs, an aggregated stream also writes a compacted result table.
COMPACT_EVERY = 20


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    base = f"{work_dir.rstrip('/')}/{name}"
    return f"{base}/changelog", f"{base}/_checkpoint"


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_category_report(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the arriving export files in ``source``; return the category report."""
    changelog, checkpoint = _paths(work_dir, "category_report")
    stream = read_snapshot_stream(spark, source, fmt, files_per_batch)
    query = sinks.start_update(
        category_report(stream),
        changelog,
        checkpoint,
        keys=["category_name"],
        compact_every=compact_every,
    )
    _await(query)
    result = sinks.current(spark, changelog, ["category_name"])
    return result.select("category_name", "avg_engagement_rate", "total_views", "num_records")


def run_keyword_counts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the arriving export files in ``source``; return the keyword counts."""
    changelog, checkpoint = _paths(work_dir, "keyword_counts")
    stream = read_snapshot_stream(spark, source, fmt, files_per_batch)
    query = sinks.start_update(
        keyword_counts(stream),
        changelog,
        checkpoint,
        keys=["token"],
        compact_every=compact_every,
    )
    _await(query)
    return sinks.current(spark, changelog, ["token"]).orderBy(F.desc("freq"), F.asc("token"))


def run_daily_trending_counts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the arriving export files in ``source``; return rows and videos per day."""
    changelog, checkpoint = _paths(work_dir, "daily_trending")
    stream = read_snapshot_stream(spark, source, fmt, files_per_batch)
    query = sinks.start_update(
        trending_pairs(stream),
        changelog,
        checkpoint,
        keys=["trending_day", "video_id"],
        compact_every=compact_every,
    )
    _await(query)
    pairs = sinks.current(spark, changelog, ["trending_day", "video_id"])
    return daily_trending_counts(pairs)


def run_viewer_action_counts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the arriving action files in ``source``; return actions per day and kind."""
    changelog, checkpoint = _paths(work_dir, "viewer_action_counts")
    stream = read_action_stream(spark, source, files_per_batch=files_per_batch)
    counts = viewer_action_counts(stream)
    query = sinks.start_update(
        counts,
        changelog,
        checkpoint,
        keys=["day", "kind"],
        compact_every=compact_every,
    )
    _await(query)
    return sinks.current(spark, changelog, ["day", "kind"])


def viewer_days(action_stream: DataFrame) -> DataFrame:
    """Running distinct actions per event day and viewer (null without one).

    Two states follow each other: every action id seen, so that a redelivery counts once
    however late it comes, and one count for each viewer and day.
    """
    return (
        action_stream.dropDuplicates(["action_id"])
        .groupBy(F.to_date("action_ts").alias("day"), "viewer_id")
        .agg(F.count(F.lit(1)).alias("num_actions"))
    )


def run_daily_active_viewers(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the arriving action files; return distinct actions and viewers per day.

    A viewer is one row a day in the kept table, so both counts of a day add up from it.
    """
    changelog, checkpoint = _paths(work_dir, "daily_active_viewers")
    keys = ["day", "viewer_id"]
    stream = read_action_stream(spark, source, files_per_batch=files_per_batch)
    query = sinks.start_update(
        viewer_days(stream), changelog, checkpoint, keys=keys, compact_every=compact_every
    )
    _await(query)
    return sinks.current(spark, changelog, keys).groupBy("day").agg(
        F.sum("num_actions").alias("num_actions"), F.count("viewer_id").alias("num_viewers")
    )


def run_action_arrival_lag(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the arriving action files; return arrivals and lag per day of action.

    The batch report, run as a stream: every action id seen is remembered, so a
    redelivery counts once however late it comes, and a day's figures are updated
    whenever one of its actions arrives, which is what the report measures.
    """
    changelog, checkpoint = _paths(work_dir, "action_arrival_lag")
    stream = read_action_stream(spark, source, files_per_batch=files_per_batch)
    query = sinks.start_update(
        activity.action_arrival_lag(stream),
        changelog,
        checkpoint,
        keys=["action_day"],
        compact_every=compact_every,
    )
    _await(query)
    return sinks.current(spark, changelog, ["action_day"])


def start_clean_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append every arriving export row, cleaned, to the Parquet table ``table``.

    With ``available_now`` the query stops once the files present are processed;
    without it, it keeps running and picks up new files as they arrive. ``fmt`` is
    the file format of the export (``parquet`` or headed ``csv``).
    """
    stream = read_snapshot_stream(spark, source, fmt, files_per_batch)
    return sinks.start_append(cleaning.clean_snapshots(stream), table, checkpoint, available_now)


def run_clean_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
) -> DataFrame:
    """Process the arriving export files into the cleaned table; return the table.

    Calling it again with the same ``work_dir`` after more files arrived resumes
    from the checkpoint and appends only the new files.
    """
    base = f"{work_dir.rstrip('/')}/clean_stream"
    table, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    _await(start_clean_stream(spark, source, table, checkpoint, files_per_batch, fmt=fmt))
    return spark.read.parquet(table)


class LatestVideoMerge:
    """``foreachBatch`` merge of arriving snapshots into a latest-snapshot table.

    Each batch adds its own latest row per video under its epoch, and leaves all other
    files as they are; a replayed batch replaces its own rows. Reading merges the rows of a
    video: the later snapshot wins and ``num_snapshots`` adds up, so every input row counts
    once. The work of a batch grows with the batch, not with the table. Every
    ``compact_every`` epochs, the merged table is written out to keep reads short.
    """

    def __init__(self, target: str, compact_every: int = COMPACT_EVERY):
        self.sink = sinks.ChangelogSink(target, history.merge_latest, compact_every)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.sink(history.latest_snapshot_per_video(cleaning.clean_snapshots(batch)), epoch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The merged table: one row per video."""
        return sinks.current(spark, self.sink.path, history.merge_latest)


class DailyTableLoad:
    """``foreachBatch`` load of cleaned export rows into a table partitioned by trending day.

    The table has one row per export, region, video and day; of several, the best by
    ``regions.best_per_day``. Only the days of a batch are written again. Rows without
    a readable day go to a folder of their own for each batch.
    """

    def __init__(self, target: str):
        self.table = DayTable(f"{target}/days", "trending_day")
        self.rejected = f"{target}/rejects"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        undated = F.col("trending_day").isNull()
        with kept(batch) as rows:
            rows.where(undated).write.mode("overwrite").parquet(f"{self.rejected}/epoch={epoch_id}")
            self.table.load(rows.where(~undated), epoch_id, regions.best_per_day)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """All rows without a readable day, repeats included."""
        return spark.read.parquet(self.rejected).drop("epoch")


def run_daily_table_load(
    spark: SparkSession, source: str, regional: str, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Load the arriving files of the main and the regional export; return the table."""
    base = f"{work_dir.rstrip('/')}/daily_table"
    load = DailyTableLoad(base)
    main = read_snapshot_stream(spark, source, files_per_batch=files_per_batch)
    other = read_file_stream(
        spark, regional, text_schema(REGIONAL_COLUMNS), files_per_batch=files_per_batch
    )
    rows = regions.daily_rows(cleaning.clean_snapshots(main), cleaning.clean_snapshots(other))
    query = (
        rows.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return load.table.current(spark).select(*regions.DAILY_COLUMNS)


def run_upsert_latest(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Merge the arriving export files into the latest-snapshot table; return it."""
    base = f"{work_dir.rstrip('/')}/latest_video_stats"
    merge = LatestVideoMerge(f"{base}/table", compact_every)
    stream = read_snapshot_stream(spark, source, fmt, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return merge.current(spark).select(*history.LATEST_COLUMNS)


__all__ = [
    "DailyTableLoad",
    "LatestVideoMerge",
    "category_report",
    "daily_trending_counts",
    "keyword_counts",
    "run_action_arrival_lag",
    "run_category_report",
    "run_clean_stream",
    "run_daily_active_viewers",
    "run_daily_table_load",
    "run_daily_trending_counts",
    "run_keyword_counts",
    "run_upsert_latest",
    "run_viewer_action_counts",
    "start_clean_stream",
    "trending_pairs",
    "viewer_action_counts",
    "viewer_days",
]
