"""Exactly-once sinks for streaming results.

Aggregated streams run in update mode: every micro-batch emits the new values of the
keys it changed. ``ChangelogSink`` writes each batch to its own ``epoch=<n>`` folder
with overwrite, so a batch replayed after a restart (Spark replays the last
uncommitted epoch with the same offsets) replaces its own earlier attempt instead of
adding to it. ``current`` reads the changelog back as a table: for every key, the
row of the latest epoch that changed it, picked with a partial aggregation.

Appending streams use Spark's file sink, whose metadata log makes the output
exactly-once across restarts by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


Merge = Callable[[DataFrame], DataFrame]


def newest_per_key(keys: list[str]) -> Merge:
    """Merges changelog rows to one per key, that of the latest epoch."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "epoch"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return merge


class ChangelogSink:
    """``foreachBatch`` writer of the rows each epoch changes, one folder per epoch.

    ``merge`` turns rows of several epochs into the current table, and may be applied to its
    own results. With it and ``compact_every`` set, every ``compact_every``-th epoch also
    writes a compacted copy of the current table (``_compacted/upto=<n>``), so that
    reading the current table only merges the newest compaction with the epochs
    after it, however long the stream has run.
    """

    def __init__(self, path: str, merge: Merge | None = None, compact_every: int = 0):
        self.path = path.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")
        if self.merge and self.compact_every and (epoch_id + 1) % self.compact_every == 0:
            compact(batch.sparkSession, self.path, self.merge, epoch_id)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current(spark: SparkSession, path: str, merge: Merge | list[str], schema=None) -> DataFrame:
    """The table that a changelog written by ``ChangelogSink`` adds up to.

    A list of keys stands for their newest rows. The newest compaction is merged with the
    epochs after it; without one, all epochs are merged. An empty changelog reads as an
    empty table of ``schema`` when one is given.
    """
    log = _read(spark, path)
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"no changelog at {path}")
        return spark.createDataFrame([], schema)
    merge = newest_per_key(merge) if isinstance(merge, list) else merge
    return _as_of(spark, path, log, merge, compactions_before=None)


def _as_of(spark, path, log, merge, compactions_before):
    compacted = _read(spark, f"{path}/_compacted")
    if compacted is not None and compactions_before is not None:
        compacted = compacted.where(F.col("upto") < F.lit(compactions_before))
    if compacted is None or compacted.limit(1).count() == 0:
        return merge(log)
    upto = compacted.select(F.max("upto")).scalar()
    base = compacted.where(F.col("upto") == upto).withColumnRenamed("upto", "epoch")
    return merge(base.unionByName(log.where(F.col("epoch") > upto)))


def compact(spark: SparkSession, path: str, merge: Merge, upto: int) -> None:
    """Write the table as of epoch ``upto`` to ``_compacted/upto=<upto>``.

    It is built from strictly older compactions and the epochs up to ``upto`` only,
    so compacting the same epoch again (a replayed batch) rebuilds the same copy.
    """
    log = spark.read.parquet(path).where(F.col("epoch") <= F.lit(upto))
    table = _as_of(spark, path, log, merge, compactions_before=upto)
    table.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")


def start_update(
    df: DataFrame,
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
    keys: list[str] | None = None,
    compact_every: int = 0,
) -> StreamingQuery:
    """Run an aggregated stream in update mode into a changelog."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(changelog, newest_per_key(keys) if keys else None, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_append(
    df: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run an appending stream into a Parquet table with Spark's file sink."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)
