"""Token totals by source, language and tokenizer, kept up to date by changes.

A change is a text with a sign: +1 when a document comes in, -1 when it goes, and both,
with the old and the new text, when it is revised or counted by another tokenizer. Sums
of signed counts are all that is kept, so a batch costs as much as its changes, however
large the corpus is.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import cache
from time import time_ns

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the texts are split before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")


@cache
def _encoding(ranks: bytes, split: str) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "ranks",
        pat_str=split,
        mergeable_ranks={b64decode(piece): int(rank) for piece, rank in pairs},
        special_tokens={},
    )


def signed_totals(changes: DataFrame, ranks_path: str, tokenizer: str, split: str = SPLIT) -> DataFrame:
    """What ``changes`` (source, lang, sign, text) add to the documents and tokens of each group.

    ``ranks_path`` is a file of byte pairs with their ranks. A null or empty text has no
    tokens but counts as a document; nulls in source and language are groups of their
    own, and a change without a sign counts for nothing. Repeated rows all count.
    """
    spark = changes.sparkSession
    ranks = bytes(spark.read.format("binaryFile").load(ranks_path).first()["content"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks, split).encode_ordinary
        for rows in batches:
            tokens = [len(encode(text)) if text else 0 for text in (x.as_py() for x in rows.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(x) for x in ("source", "lang", "sign")), pa.array(tokens, pa.int64())],
                names=["source", "lang", "sign", "tokens"],
            )

    rows = changes.select("source", "lang", F.col("sign").cast("long").alias("sign"), "text")
    counted = rows.where("sign is not null").mapInArrow(
        count, "source string, lang string, sign long, tokens long"
    )
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


def _append(totals: DataFrame, folder: str, merged: bool, batch: int) -> None:
    # Even a batch without changes leaves a row, so that it replaces an earlier attempt.
    nothing = totals.sparkSession.range(1).selectExpr("0L documents", "0L tokens")
    rows = totals.unionByName(nothing, allowMissingColumns=True).withColumns(
        {"attempt": F.lit(time_ns()), "merged": F.lit(int(merged)), "batch": F.lit(batch).cast("long")}
    )
    rows.coalesce(1).write.mode("append").partitionBy("merged", "batch").parquet(folder)


def commit_batch(totals: DataFrame, folder: str, batch: int) -> None:
    """Add the signed totals of one batch to the table in ``folder``.

    A batch is one small file that is moved into place when it is complete, so it counts
    whole or not at all. A batch that is committed again gets a new file, and only the
    latest one counts: a retry is never counted twice, and one that fails leaves the
    earlier attempt as it was.
    """
    _append(totals, folder, False, batch)


def _standing(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that count: the latest merged ones, and all batches after them."""
    rows = spark.read.parquet(folder)
    upto = F.coalesce(rows.where("merged = 1").select(F.max("batch")).scalar(), F.lit(-1))
    rows = rows.where(F.when(F.col("merged") == 1, F.col("batch") == upto).otherwise(F.col("batch") > upto))
    last = rows.groupBy("merged", "batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["merged", "batch", "attempt"])


def _summed(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")


def merge_batches(spark: SparkSession, folder: str) -> None:
    """Sum all committed batches up in one file, after which their own are not read any more.

    A merged batch stands: committing it again changes nothing. Batches are numbered upwards
    from 0, and none may be committed at the same time.
    """
    rows = _standing(spark, folder)
    _append(_summed(rows), folder, True, rows.select(F.max("batch")).first()[0])


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each group after all committed batches; groups without documents are left out."""
    return _summed(_standing(spark, folder)).where("documents != 0")
