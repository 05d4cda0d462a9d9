"""Exact search for the largest inner products, by a uniform threshold in three phases.

An inner product is a sum over slices of the dimensions, and each slice ranks the vectors
by its own part of the sum.

1. Every slice hands in the top of its ranking. The k-th best full score among those
   vectors is a safe cutoff: at least k vectors reach it.
2. The cutoff goes back to all slices. A vector whose parts all stay below an equal share
   of it can't reach it, so only vectors with a part at or above that share are collected.
3. The full scores of the collected vectors decide.

Vectors and queries are dealt into blocks, and each task compares one block of each.
What it returns is at most k rows for a query, however many vectors are alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelens.llm.storage import saved
from engagelens.llm.vectors import finite, matrix, whole
from engagelens.sources.tables import read_table

SLICES = 4
#: Queries and vectors that a task compares. With few vectors, smaller blocks keep tasks busy.
QUERY_BLOCK = 8192
VECTOR_BLOCK = 16384
_LEAST_BLOCK = 512
_BLOCKS = 64

#: Queries scored at once, which bounds the memory of a task.
_ROWS = 128
#: Vectors are ranked in runs of this many: the best k lie in the k runs with the best maxima.
_RUN = 64

Scored = Iterator[tuple[slice, np.ndarray]]


def _parts(queries: pa.Table, vectors: pa.Table) -> Scored:
    """For some queries at a time, the parts of their scores: slice, query, vector.

    A query's own vector and the places that fill up the last run score minus infinity.
    """
    a, b = matrix(queries["vector"]), matrix(vectors["vector"])
    width = max(a.shape[1], b.shape[1], 1)
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest >= 2**53:
        raise OverflowError("inner products beyond 2^53 are not exact")
    kind = np.float32 if largest < 2**24 else np.float64
    a, b = a.astype(kind), b.T.astype(kind)
    asked, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    order = np.argsort(ids)
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    for at in range(0, len(a), _ROWS):
        rows = slice(at, min(at + _ROWS, len(a)))
        scores = np.full((SLICES, rows.stop - at, -(-len(ids) // _RUN) * _RUN), -np.inf, kind)
        for part, low, high in zip(scores, cuts[:-1], cuts[1:], strict=True):
            part[:, : len(ids)] = a[rows, low:high] @ b[low:high]
        place = np.minimum(np.searchsorted(ids, asked[rows], sorter=order), len(ids) - 1)
        own = np.flatnonzero(ids[order[place]] == asked[rows])
        scores[:, own, order[place[own]]] = -np.inf
        yield rows, scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row the places of its ``k`` largest scores, or of more, in no order."""
    runs = scores.reshape(len(scores), -1, _RUN)
    if runs.shape[1] > k:
        top = np.argpartition(runs.max(axis=2), -k, axis=1)[:, -k:]
        places = (top[:, :, None] * _RUN + np.arange(_RUN)).reshape(len(scores), -1)
        scores = np.take_along_axis(scores, places, axis=1)
    else:
        places = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.take_along_axis(places, np.argpartition(scores, -k, axis=1)[:, -k:], axis=1)


def _tops(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Phase 1: the best full scores among the vectors that lead the rankings of the slices."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, found = [np.zeros(0, np.int64)], [np.zeros(0)]
        for rows, scores in _parts(queries, vectors) if len(queries) and len(vectors) else ():
            places = np.sort(np.concatenate([_best(x, min(k, _RUN)) for x in scores], axis=1), axis=1)
            full = sum(np.take_along_axis(x, places, axis=1) for x in scores)
            full[:, 1:][places[:, 1:] == places[:, :-1]] = -np.inf
            full = -np.sort(-full, axis=1)[:, :k]
            some = np.isfinite(full)
            ids.append(np.repeat(queries["id"].to_numpy()[rows], some.sum(axis=1)))
            found.append(full[some])
        return pa.table({"id": np.concatenate(ids), "score": np.concatenate(found).astype(np.int64)})

    return run


def _collected(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Phases 2 and 3: vectors with a part above its share of the cutoff, by full score."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        cutoffs = queries["cutoff"].to_numpy().astype(float) if len(queries) else None
        for rows, scores in _parts(queries, vectors) if len(queries) and len(vectors) else ():
            cutoff = np.nan_to_num(cutoffs[rows], nan=np.finfo(np.float32).min)
            share = (cutoff / SLICES).astype(scores.dtype)
            query, place = np.nonzero((scores >= np.nextafter(share, -np.inf)[:, None]).any(axis=0))
            full = scores[:, query, place].sum(axis=0)
            enough = full >= cutoff[query]
            query, full = query[enough], full[enough].astype(np.int64)
            vector = vectors["id"].to_numpy()[place[enough]]
            order = np.lexsort((vector, -full, query))
            query, vector, full = query[order], vector[order], full[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append(np.stack([queries["id"].to_numpy()[rows][query], vector, full])[:, first])
        return pa.table(dict(zip(("query", "id", "score"), np.concatenate(found, axis=1), strict=True)))

    return run


def _one_each(rows: DataFrame, key: str, vector: str) -> DataFrame:
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    return rows.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, its own left out.

    Both tables have a whole number as ``key`` and whole numbers in ``vector``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by the
    smaller id, and a query has fewer rows if there are fewer other vectors. Rows with a
    null key or vector take no part. Rows that share a key are one vector, the smallest of
    theirs. Shorter vectors are filled up with zeros. Other columns are left out. A score
    that could exceed 2^53 is an error.
    """
    if not 1 <= k <= _RUN:
        raise ValueError(f"k must be from 1 to {_RUN}")
    rows = saved(_one_each(vectors.where(F.col(vector).isNotNull()), key, vector), "vectors")
    asked = saved(_one_each(queries.where(F.col(vector).isNotNull()), key, vector), "queries")
    size = rows.count()
    parts = math.ceil(size / min(max(size / _BLOCKS, _LEAST_BLOCK), VECTOR_BLOCK)) or 1
    blocks = math.ceil(asked.count() / QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    def compared(asked: DataFrame, work: Callable, schema: str) -> DataFrame:
        left = dealt(asked, "block", blocks, "part", parts).groupBy("block", "part")
        right = dealt(rows, "part", parts, "block", blocks).groupBy("block", "part")
        return left.cogroup(right).applyInArrow(work, schema)

    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    tops = compared(asked, _tops(k), "id long, score long").withColumn("place", place)
    cutoffs = tops.where(F.col("place") == k).select("id", F.col("score").alias("cutoff"))
    asked = asked.join(cutoffs, "id", "left")

    found = compared(asked, _collected(k), "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner products for every 50th one, in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings").where(finite("embedding"))
    rows = rows.select("vec_id", whole("embedding", 256).alias("vector"))
    return largest_products(rows, rows.where(F.col("vec_id") % 50 == 0))
