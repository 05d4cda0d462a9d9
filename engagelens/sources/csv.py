"""CSV exports and CSV reports.

The reader takes names from the header row, keeps every column as text and keeps
line breaks inside quoted fields. Parsing is permissive: short records are padded
with nulls and extra fields are dropped. A quoted empty string reads as null.

The report writer uses the same dialect as the reader (a doubled quote escapes a
quote) and keeps edge white space, so a report read back with ``read_csv`` has the
values it was written with; only an empty string reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options shared by reading and writing, so reports round-trip.
DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a headed CSV export as all-text columns.

    ``multiline`` keeps line breaks inside quoted fields; Spark then reads each
    file in one task, so large exports should come as many files. Without a
    ``schema`` the names come from the header and every column is a string; no
    type inference runs.
    """
    reader = (
        spark.read.options(**DIALECT)
        .option("header", True)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_report(
    df: DataFrame,
    path: str,
    single_file: bool = True,
    order: list | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write a report as a headed CSV folder, replacing earlier output.

    With ``single_file`` the folder holds one part file. The rows pass through one
    writer task, which suits bounded reports (rankings, top-k, per-category
    tables); set it off for reports that grow with the data. ``order`` sorts the
    rows of that one file: the rows are gathered into one partition and sorted
    there, which needs a single exchange, where a global sort followed by
    ``coalesce(1)`` would add a range-sampling pass and still sort in one task.
    Without ``single_file``, ``rows_per_file`` limits the rows of each file, so that no
    task has to read a long one back.
    """
    if single_file and order:
        out = df.repartition(1).sortWithinPartitions(*order)
    elif single_file:
        out = df.coalesce(1)
    else:
        out = df.orderBy(*order) if order else df
    writer = out.write.mode("overwrite")
    if rows_per_file and not single_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    (
        writer.options(**DIALECT)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report`` with its column types restored."""
    return read_csv(spark, path, multiline=True, schema=schema)
