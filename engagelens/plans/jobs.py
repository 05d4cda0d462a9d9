"""Whole batch jobs.

A job runs eagerly: it writes its outputs or computes its side reports, and returns
a ``JobRun`` with its main output table and a ``report`` of the figures it logged.
The ``*_job(spark, data_dir)`` functions bind a job to the tables in a folder and
return the main output.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagelens import __version__
from engagelens.operators import (
    cleaning,
    features,
    forecast,
    history,
    joins,
    keywords,
    materialize,
    model_selection,
    quality,
    recommend,
    reports,
    sampling,
)
from engagelens.plans.snapshots import enriched, raw_snapshots
from engagelens.plans.sql import publish_time_sql, trending_day_sql, with_enriched
from engagelens.runtime import run_dir, stable_dir
from engagelens.sources.csv import read_report, write_report
from engagelens.sources.parquet import read_written, write_table
from engagelens.sources.tables import read_table

log = logging.getLogger("engagelens")

@dataclass
class JobRun:
    """Main output of a job and the figures it reported."""

    output: DataFrame
    report: dict = field(default_factory=dict)


def _counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, computed in a single job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("output"), "num_rows"
        )
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: All columns that the five reports read.
REPORT_COLUMNS = (*reports.TOP_VIDEO_COLUMNS, "category_name", "publish_hour")


def _write_reports(
    kept: DataFrame, out_dir: str, single_file_keywords: bool = True
) -> dict[str, DataFrame]:
    """Write the five reports over ``kept`` as CSV folders in ``out_dir``; return them read back."""
    built = {
        "top_categories": (
            reports.top_categories(kept, ordered=False),
            reports.category_ranking(),
        ),
        "best_hours": (reports.best_hours(kept, ordered=False), reports.hour_ranking()),
        "top_videos": (reports.top_videos(kept), None),
        "top_channels": (reports.top_channels(kept), None),
        "trending_keywords": (
            keywords.trending_keywords(kept, ordered=False),
            keywords.keyword_ranking(),
        ),
    }
    # The five writes are independent jobs over the kept table; submitting them
    # from separate threads lets Spark's scheduler run them side by side.
    single = {name: True for name in built}
    single["trending_keywords"] = single_file_keywords
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = [
            pool.submit(write_report, report, f"{out_dir}/{name}.csv", single[name], order)
            for name, (report, order) in built.items()
        ]
        for future in futures:
            future.result()
    return {
        name: read_report(kept.sparkSession, f"{out_dir}/{name}.csv", report.schema)
        for name, (report, _) in built.items()
    }


def run_engagement_report(
    spark: SparkSession, raw: DataFrame, out_dir: str, single_file_keywords: bool = True
) -> JobRun:
    """Clean, filter and enrich an export once, then write the table and five reports.

    The enriched rows are written once, as the Parquet table ``cleaned``, and that
    written copy is the one every report reads: each report scans only its own
    columns from it, nothing is recomputed from the raw export, and the copy
    survives lost executors where cached blocks would not. Reports are headed CSV
    folders with one file each, sorted in their report order. Every output replaces
    earlier output in ``out_dir``. The returned table has the row count of each
    output, read back.

    Four reports are bounded (categories, hours, top 100, top 50). The keyword
    report holds every distinct keyword, so it grows with the vocabulary; a one-file
    folder puts it through one writer task. ``single_file_keywords=False`` writes it
    instead as globally sorted part files, whose file-name order is the report order.
    """
    table = f"{out_dir}/cleaned.parquet"
    write_table(features.enrich_snapshots(cleaning.clean_snapshots(raw)), table)
    kept = read_written(spark, table)
    read_back = _write_reports(kept, out_dir, single_file_keywords)
    read_back["cleaned"] = read_written(spark, table)
    return JobRun(_counts(read_back), {"out_dir": out_dir})


def run_cached_reports(enriched: DataFrame, out_dir: str) -> JobRun:
    """Write the five reports from a kept copy of the enriched rows, then release it.

    The copy has only the columns that the reports read, so texts such as descriptions
    take no memory. Reports are CSV folders in ``out_dir``, as in
    ``run_engagement_report``; the job reports their row counts. The output is the
    enriched rows themselves, unchanged.
    """
    with materialize.kept(enriched.select(*REPORT_COLUMNS)) as kept:
        written = _write_reports(kept, out_dir)
    counts = {r["output"]: r["num_rows"] for r in _counts(written).collect()}
    log.info("reports from the kept copy: %s", counts)
    return JobRun(enriched, counts)


def engagement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on the main export into a fresh folder; rows per output."""
    out = run_dir(spark, "engagement_report")
    return run_engagement_report(spark, raw_snapshots(spark, data_dir), out).output


def run_title_word_count(clean: DataFrame, k: int = 10) -> JobRun:
    """Unicode title-word counts over all cleaned rows, reporting the ``k`` most frequent."""
    counts = keywords.word_counts(clean)
    top = [(r["word"], r["freq"]) for r in keywords.top_words(counts, k).collect()]
    log.info("top %d title words: %s", k, top)
    return JobRun(counts, {"top_words": top})


def title_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all cleaned titles; the top 10 are logged."""
    return run_title_word_count(cleaning.clean_snapshots(raw_snapshots(spark, data_dir))).output


def run_viewer_activity_join(viewers: DataFrame, actions: DataFrame) -> JobRun:
    """Inner and left joins of viewers to actions; the output is the left join, flagged."""
    inner = joins.join_viewer_actions_inner(viewers, actions)
    left = joins.join_viewer_actions_left(viewers, actions)
    return JobRun(joins.viewer_activity(viewers, actions), {"inner": inner, "left": left})


def viewer_activity_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer with each of their actions, viewers without actions once."""
    viewers = read_table(spark, data_dir, "viewers")
    actions = read_table(spark, data_dir, "viewer_actions")
    return run_viewer_activity_join(viewers, actions).output


def run_category_lookup_quality(clean: DataFrame) -> JobRun:
    """Name every distinct category id by the fixed map; count rows without a title."""
    labels = features.category_labels(clean.select("category_id").distinct())
    counts = quality.quality_counts(clean).first()
    report = {"num_rows": counts["num_rows"], "bad_rows": counts["bad_rows"]}
    log.info("rows without a title: %d of %d", report["bad_rows"], report["num_rows"])
    return JobRun(labels, report)


def category_lookup_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names of all cleaned ids; the bad-title count is logged."""
    clean = cleaning.clean_snapshots(raw_snapshots(spark, data_dir))
    return run_category_lookup_quality(clean).output


def input_fingerprint(df: DataFrame) -> str:
    """A short key naming the files ``df`` reads, as they are now, and this library's version.

    Restartable copies are found again under it. A file that is replaced under its old
    name, or a new version of the cleaning rules, gets a new key rather than an old copy.
    """
    file = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time")
    )
    files = df.select(file.alias("file")).distinct().agg(F.bit_xor("file"), F.count("*")).first()
    return hashlib.sha1(repr((__version__, *files)).encode("utf-8")).hexdigest()[:16]


def run_materialize(clean: DataFrame, copy_path: str, partitions: int = 8) -> JobRun:
    """Spread over ``partitions``, keep for reuse, and save a restartable copy.

    The returned table reads the copy. A restarted run with the same ``copy_path``
    finds the copy and neither re-reads nor re-cleans the export.
    """
    spread = materialize.repartition_evenly(clean, partitions)
    with materialize.kept(spread) as kept:
        copy, reused = materialize.saved_copy(kept, copy_path)
        n = copy.count() if reused else kept.count()
    log.info("materialized %d rows at %s (reused: %s)", n, copy_path, reused)
    return JobRun(copy, {"num_rows": n, "reused": reused, "path": copy_path})


def materialize_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows over 8 partitions, kept, and copied so a restart resumes."""
    raw = raw_snapshots(spark, data_dir)
    path = stable_dir(spark, "materialized_snapshots", input_fingerprint(raw))
    return run_materialize(cleaning.clean_snapshots(raw), path).output


def run_sample_snapshots(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> JobRun:
    """Report the size of a seeded sample of all rows; pass on rows with 1000+ views."""
    n = sampling.sample_seeded(clean, fraction, seed).count()
    log.info("seeded %.2f%% sample: %d rows", fraction * 100, n)
    return JobRun(cleaning.min_views(clean), {"sample_rows": n})


def sample_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with 1000+ views; the 1% sample size is logged."""
    return run_sample_snapshots(cleaning.clean_snapshots(raw_snapshots(spark, data_dir))).output


def run_als_recommendation(
    ratings: DataFrame, n: int = 2, blocks: int | None = None
) -> JobRun:
    """Keyed 80/20 split, ALS fit on train, held-out RMSE and top-``n`` items per user."""
    train, test = recommend.train_test(ratings)
    model = recommend.fit_als(train, blocks=blocks)
    score = recommend.rmse(model.predict(test)).first()
    report = {"rmse": score["rmse"], "n": score["n"]}
    log.info("held-out RMSE %s over %d pairs", report["rmse"], report["n"])
    return JobRun(model.recommend(n), report)


def als_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 2 items for every trained user; held-out RMSE is logged."""
    return run_als_recommendation(read_table(spark, data_dir, "video_ratings")).output


def run_rating_model_selection(ratings: DataFrame, out_dir: str) -> JobRun:
    """Choose settings on the training ratings, save the chosen model, predict the held-out ratings.

    The model goes to ``out_dir``; the report has the error of every candidate and the choice.
    """
    train, test = recommend.train_test(ratings)
    train = materialize.checkpoint(train)
    if train.isEmpty():
        return JobRun(test.withColumn("prediction", F.lit(None).cast("float")).limit(0), {"errors": {}})
    errors = model_selection.validation_errors(train)
    for settings, error in errors.items():
        log.info("%s: cross-validated error %s", settings, error)
    chosen = model_selection.best(errors)
    model_selection.fit(train, chosen).save(out_dir)
    model = model_selection.load_model(ratings.sparkSession, out_dir)
    log.info("chosen: %s, saved to %s", chosen, out_dir)
    return JobRun(model.predict(test), {"errors": errors, "chosen": chosen})


def rating_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by the model that cross-validation chose."""
    ratings = read_table(spark, data_dir, "video_ratings")
    return run_rating_model_selection(ratings, run_dir(spark, "rating-model")).output


def run_views_forecast(dated: DataFrame) -> JobRun:
    """Fit on the earlier days; predict the next day's views for the last fifth of the days.

    The error is reported beside that of predicting unchanged views.
    """
    with materialize.kept(forecast.growth_cases(dated)) as cases:
        train, test = forecast.train_and_test(cases)
        if test.isEmpty():
            return JobRun(test.withColumn("predicted_views", F.lit(0.0)), {"n": 0})
        predicted = materialize.checkpoint(forecast.forecast_views(train, test))
    report = forecast.forecast_errors(predicted).first().asDict()
    log.info("forecast error %(error).4f, unchanged views %(error_unchanged).4f (%(n)d cases)", report)
    return JobRun(predicted, report)


def views_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's views predicted one day ahead, for the last fifth of the days."""
    dated = history.with_trending_day(enriched(spark, data_dir))
    run = run_views_forecast(dated)
    return run.output.select("video_id", "trending_day", "next_views", "predicted_views")


def run_validation(raw: DataFrame, out_dir: str) -> JobRun:
    """Validate raw rows; write valid ones cleaned and quarantine the rest with reasons.

    The cleaned table and the quarantine table are Parquet folders in ``out_dir``;
    the output lists every row's reasons. The reported counts are observed while
    the two tables are written, so they cost no extra pass.
    """
    checked = quality.validation_reasons(raw)
    valid_seen, quarantined_seen = Observation("valid"), Observation("quarantined")
    valid = cleaning.clean_snapshots(checked.where(F.col("valid")).select(*raw.columns))
    quarantined = checked.where(~F.col("valid")).drop("valid")
    rows = F.count(F.lit(1)).alias("rows")
    write_table(valid.observe(valid_seen, rows), f"{out_dir}/cleaned.parquet")
    write_table(quarantined.observe(quarantined_seen, rows), f"{out_dir}/quarantine.parquet")
    report = {
        "valid_rows": valid_seen.get["rows"],
        "quarantined_rows": quarantined_seen.get["rows"],
    }
    log.info("validation: %(valid_rows)d valid, %(quarantined_rows)d quarantined", report)
    out = checked.select("video_id", "trending_date", "reasons", "valid")
    return JobRun(out, report)


def snapshot_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw row its validation failures; valid and quarantined rows are written."""
    raw = raw_snapshots(spark, data_dir)
    return run_validation(raw, run_dir(spark, "validation")).output


ENGAGEMENT_REPORT_JOB_SQL = with_enriched(
    f"""SELECT 'top_categories' AS output,
       (SELECT count(*) FROM (SELECT category_name FROM enriched GROUP BY 1)) AS num_rows
UNION ALL SELECT 'best_hours',
       (SELECT count(*) FROM (SELECT publish_hour FROM enriched GROUP BY 1))
UNION ALL SELECT 'top_videos', (SELECT least(count(*), 100) FROM enriched)
UNION ALL SELECT 'top_channels',
       (SELECT least(count(*), 50) FROM (SELECT channel_title FROM enriched GROUP BY 1))
UNION ALL SELECT 'trending_keywords', (SELECT count(DISTINCT lower(token)) FROM (
       SELECT unnest(regexp_extract_all(title, '[A-Za-z0-9]{{2,}}')) AS token FROM enriched))
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM enriched)"""
)

VIEWER_ACTIVITY_JOIN_SQL = """
SELECT v.viewer_id, v.handle, v.display_name, a.action_id, a.video_id,
       a.detail.action AS action, a.detail.day AS day, a.viewer_id IS NOT NULL AS matched
FROM viewers v LEFT JOIN viewer_actions a ON a.viewer_id = v.viewer_id
"""


def _good_number_sql(col: str, dtype: str) -> str:
    return (
        f"COALESCE(regexp_matches({col}, '^[0-9]+(\\r?\\n)?$') AND "
        f"TRY_CAST(regexp_replace({col}, '\\r?\\n$', '') AS {dtype}) IS NOT NULL, false)"
    )


_REASONS_SQL = ", ".join(
    [
        f"CASE WHEN {_good_number_sql(c, 'BIGINT')} THEN NULL ELSE 'bad_{c}' END"
        for c in ("views", "likes", "dislikes", "comment_count")
    ]
    + [
        f"CASE WHEN {_good_number_sql('category_id', 'INTEGER')} THEN NULL "
        "ELSE 'bad_category_id' END",
        f"CASE WHEN ({publish_time_sql()}) IS NULL THEN 'bad_publish_time' END",
        "CASE WHEN title IS NULL OR title = '' THEN 'missing_title' END",
        f"CASE WHEN ({trending_day_sql()}) IS NULL THEN 'bad_trending_date' END",
    ]
)

SNAPSHOT_VALIDATION_SQL = f"""
SELECT video_id, trending_date, reasons, len(reasons) = 0 AS valid FROM (
  SELECT video_id, trending_date,
         list_sort(list_filter([{_REASONS_SQL}], lambda x: x IS NOT NULL)) AS reasons
  FROM video_snapshots
)
"""
