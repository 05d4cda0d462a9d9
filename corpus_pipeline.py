"""Turns raw documents into a training mix.

Stages run in order; each reads what the one before has written. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.decontaminate import remove_benchmark
from engagelens.llm.line_dedup import drop_site_lines
from engagelens.llm.mixing import mixed_documents
from engagelens.llm.near_dedup import keep_one_of_each
from engagelens.llm.quality import drop_repetitive
from engagelens.llm.storage import saved
from engagelens.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with enough words that do not repeat themselves."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return _recounted(drop_site_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _recounted(remove_benchmark(docs, read_table(spark, data_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
