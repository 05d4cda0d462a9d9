"""Readers and writers: named Parquet tables, CSV exports and reports, Parquet output."""

from engagelens.sources.csv import read_csv, read_report, write_report
from engagelens.sources.parquet import read_written, write_table
from engagelens.sources.tables import read_table, table_path

__all__ = [
    "read_csv",
    "read_report",
    "read_table",
    "read_written",
    "table_path",
    "write_report",
    "write_table",
]
