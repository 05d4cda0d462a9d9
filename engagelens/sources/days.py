"""Parquet tables partitioned by day, into which numbered batches are merged."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DayTable:
    """A table with a folder per day, of which a batch writes only the days it touches.

    A day has two slots. A batch reads the slot in use, merges its rows in and writes the
    other one, so the rows in use stay whole until the new ones are complete, and a job
    that fails half way leaves each day either as it was or merged. Storage stays at two
    copies. Batches are numbered upwards; days that already hold a batch are not
    merged with it again. One batch loads at a time.
    """

    def __init__(self, path: str, day: str):
        self.path = path.rstrip("/")
        self.day = day

    def _read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _in_use(self, rows: DataFrame) -> dict[date, tuple[int, int]]:
        """For each day the last batch it holds and the slot of that; as many as there are days."""
        newest = rows.groupBy(self.day).agg(F.max(F.struct("_batch", "_slot")).alias("newest"))
        return {row[0]: tuple(row[1]) for row in newest.collect()}

    def _slot(self, in_use: dict[date, tuple[int, int]]):
        """The slot in use on a row's day; a filter on it picks folders without reading them."""
        second = [day for day, (_, slot) in in_use.items() if slot == 1]
        return F.when(F.col(self.day).isin(second), 1).otherwise(0)

    def current(self, spark: SparkSession) -> DataFrame:
        """The rows of all days after the last batch; an error if nothing was ever loaded."""
        rows = spark.read.parquet(self.path)
        slot = self._slot(self._in_use(rows))
        return rows.where(F.col("_slot") == slot).drop("_slot", "_batch")

    def load(self, rows: DataFrame, batch: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``rows`` into their days; ``merge`` makes a day's rows of old and new ones.

        ``merge`` must keep the column of the day, and leave some row of each day.
        """
        touched = [row[0] for row in rows.select(self.day).distinct().collect()]
        stored = self._read(rows.sparkSession)
        in_use = {}
        if stored is not None:
            stored = stored.where(F.col(self.day).isin(touched))
            in_use = self._in_use(stored)
            touched = [day for day in touched if in_use.get(day, (-1, 0))[0] < batch]
        if not touched:
            return
        merged = rows.where(F.col(self.day).isin(touched))
        if in_use:
            slot = self._slot(in_use)
            old = stored.where(F.col(self.day).isin(touched) & (F.col("_slot") == slot))
            merged = merged.select(*old.drop("_slot", "_batch").columns).unionByName(
                old.drop("_slot", "_batch")
            )
        other = F.lit(1) - self._slot(in_use)
        merged = merge(merged).withColumns({"_batch": F.lit(batch).cast("long"), "_slot": other})
        (
            merged.hint("rebalance", self.day)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.day, "_slot")
            .parquet(self.path)
        )
