"""Removing lines that many pages of one site share.

The pages of a site that have a line, divided by all pages of the site, tell template
text (menus, notices, licence lines) from content: the ratio is the same for a large
and a small site, where a plain count is not. Long lines do not recur by chance, so the
ratio from which a line is boilerplate falls with the number of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.storage import saved
from engagelens.sources.tables import read_table

#: One-word lines on a larger share of a site's pages are boilerplate; for a line of n
#: words an n-th of this share is enough.
MAX_RATIO = 0.1
#: A line on fewer pages is boilerplate only if all pages of a smaller site have it.
MIN_PAGES = 5
#: A page with a larger share of its words in boilerplate lines, in percent, is left whole.
MAX_CUT = 50

_WORD = r"[^\x20\x09-\x0D]"


def _with_words(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.rlike(_WORD))


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+"))


def boilerplate_lines(
    docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Per site the hashes of its boilerplate lines.

    A site has at most ``1 / max_ratio`` times as many of them as a page has words on
    average, so each array stays small.
    """
    pages = docs.select(F.col(site).alias("site"), F.col(text).alias("text"))
    lines = F.array_distinct(_with_words(F.split("text", "\n")))
    lines = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("line"), _words(line).alias("words")))
    counts = pages.select("site", F.inline(lines)).groupBy("site", "line", "words").count()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    frequent = counts.where("count > 1").alias("f")
    least = F.least(F.lit(min_pages), F.col("pages"))
    return (
        frequent.join(totals.alias("t"), F.col("f.site").eqNullSafe(F.col("t.site")))
        .where((F.col("count") >= least) & (F.col("count") * F.col("words") > max_ratio * F.col("pages")))
        .groupBy("f.site")
        .agg(F.collect_list("line").alias("common"))
    )


def drop_site_lines(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    max_cut: int = MAX_CUT,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of their texts, other columns unchanged.

    Lines are compared exactly; repeats within a page count once, repeated rows are
    pages of their own, and pages without a site form one site. Lines without a word
    always stay. A page that would lose more than ``max_cut`` percent of its words is
    left whole: it is a copy or near copy of other pages, and what they share is their
    content. Null and empty texts stay as they are.
    """
    common = saved(boilerplate_lines(docs, site, text, max_ratio, min_pages), "site-lines")
    names = docs.columns
    # Plain names inside the join keep clashing input columns apart.
    pages = docs.toDF(*[f"c{i}" for i in range(len(names))])
    own, body = F.col(f"c{names.index(site)}"), F.col(f"c{names.index(text)}")
    lines = F.split(body, "\n")
    rest = F.filter(lines, lambda line: ~F.array_contains("common", F.xxhash64(line)) | ~line.rlike(_WORD))
    left = F.array_join(rest, "\n")
    enough = 100 * _words(left) >= (100 - max_cut) * _words(body)
    cut = F.when(F.col("common").isNotNull() & enough, left).otherwise(body)
    joined = pages.join(common.withColumnRenamed("site", "s"), own.eqNullSafe(F.col("s")), "left")
    return joined.select(
        *[
            (cut if name == text else F.col(f"c{i}")).alias(name)
            for i, name in enumerate(names)
        ]
    )


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, and how many lines that took."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    before = docs.withColumn("n_lines", lines)
    return drop_site_lines(before).select(
        "doc_id",
        "source",
        "text",
        F.col("n_lines").cast("long").alias("n_lines"),
        (F.col("n_lines") - lines).cast("long").alias("n_dropped"),
    )
