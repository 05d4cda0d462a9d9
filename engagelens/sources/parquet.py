"""Parquet tables written by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    return spark.read.parquet(path)
