"""Command line for the batch jobs.

    python -m engagelens report --source exports/ --out out/engagement
    python -m engagelens report --source export.csv --csv --out out/engagement
    python -m engagelens words --source exports/ --out out/words
    python -m engagelens validate --source exports/ --out out/validation
    python -m engagelens recommend --ratings ratings.parquet --out out/recommendations

The same file works with ``spark-submit``. The session comes from the environment
(``spark-submit`` options or ``spark-defaults.conf``); nothing here changes its
settings.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import cleaning
from engagelens.plans import jobs
from engagelens.sources.csv import read_csv, write_report
from engagelens.sources.parquet import write_table


def _export(spark: SparkSession, args) -> DataFrame:
    if args.csv:
        return read_csv(spark, args.source)
    return spark.read.parquet(args.source)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="engagelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, text in [
        ("report", "clean, enrich, write five reports and the enriched table"),
        ("words", "count title words and log the ten most frequent"),
        ("validate", "write valid rows cleaned and quarantine the others"),
    ]:
        p = sub.add_parser(name, help=text)
        p.add_argument("--source", required=True, help="export folder or file")
        p.add_argument("--csv", action="store_true", help="the export is headed CSV")
        p.add_argument("--out", required=True, help="output folder (replaced)")
        if name == "report":
            p.add_argument(
                "--split-keywords",
                action="store_true",
                help="write the keyword report as sorted part files, not one file",
            )
    p = sub.add_parser("recommend", help="fit ALS, log held-out RMSE, recommend 2 items")
    p.add_argument("--ratings", required=True, help="ratings Parquet table")
    p.add_argument("--out", required=True, help="output folder (replaced)")
    p.add_argument("--blocks", type=int, default=None, help="ALS user and item blocks")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("engagelens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"engagelens-{args.job}").getOrCreate()
    if args.job == "report":
        run = jobs.run_engagement_report(
            spark, _export(spark, args), args.out, single_file_keywords=not args.split_keywords
        )
        report = {r["output"]: r["num_rows"] for r in run.output.collect()}
    elif args.job == "words":
        run = jobs.run_title_word_count(cleaning.clean_snapshots(_export(spark, args)))
        write_report(run.output, f"{args.out}/word_counts.csv", single_file=False)
        report = run.report
    elif args.job == "validate":
        report = jobs.run_validation(_export(spark, args), args.out).report
    else:
        ratings = spark.read.parquet(args.ratings)
        run = jobs.run_als_recommendation(ratings, blocks=args.blocks)
        write_table(run.output, f"{args.out}/recommendations.parquet")
        report = run.report
    print(json.dumps(report, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
