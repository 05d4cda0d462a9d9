"""Streaming readers for arriving export files.

Streams always declare their schema (file streams cannot infer one safely) and read
at most ``files_per_batch`` new files per micro-batch, oldest first, so a backlog is
worked off in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from engagelens.schema import SNAPSHOT_TEXT_SCHEMA, VIEWER_ACTIONS_SCHEMA
from engagelens.sources.csv import DIALECT


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    files_per_batch: int = 1,
) -> DataFrame:
    """A stream of the rows of files arriving in ``path``."""
    reader = (
        spark.readStream.schema(schema)
        .format(fmt)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    if fmt == "csv":
        reader = reader.options(**DIALECT).option("header", True).option("multiLine", True)
    return reader.load(path)


def read_snapshot_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """Arriving snapshot export files, every column text."""
    return read_file_stream(spark, path, SNAPSHOT_TEXT_SCHEMA, fmt, files_per_batch)


def read_action_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """Arriving viewer-action files."""
    return read_file_stream(spark, path, VIEWER_ACTIONS_SCHEMA, fmt, files_per_batch)
