"""Keeping results between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from engagelens.runtime import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did
    it, and Spark knows the size of the table when it picks a join.
    """
    path = f"{run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
