"""The items with the highest products for every user, without scoring every pair.

The product of two vectors is at most the product of their lengths. The longest item
vectors give each user a score that its best items must reach, and with it the length that
an item needs to matter. Users and items are packed into blocks sorted by these lengths,
and only blocks that can hold a best item are multiplied. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.operators.materialize import checkpoint

BLOCK = 4096
FIRST_ITEMS = 1024
ITEMS_PER_TASK = 250_000
#: Room for rounding: products in single precision differ in their last digits.
SLACK = 1e-5

_HIT = "array<struct<user: int, item: int, score: float>>"


def _length():
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return F.sqrt(squares)


def _blocks(vectors: DataFrame, by: str, tasks: int) -> DataFrame:
    """``id``, ``features``, ``floor`` packed into blocks of rows with similar values of ``by``."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK):
                part = frame.iloc[start : start + BLOCK]
                packed = {
                    "ids": part["id"].to_numpy("int32").tobytes(),
                    "vectors": np.array(part["features"].tolist(), "float32").tobytes(),
                    "floors": part["floor"].to_numpy("float32").tobytes(),
                    "least": part[by].min(),
                    "most": part[by].max(),
                }
                yield pd.DataFrame([packed])

    ranged = vectors.repartitionByRange(tasks, by).sortWithinPartitions(by)
    schema = "ids binary, vectors binary, floors binary, least double, most double"
    return checkpoint(ranged.mapInPandas(pack, schema).repartition(tasks))


def top_items(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``user``, ``rank`` (from 1), ``item`` and ``score`` of the ``n`` best items of every user.

    Both tables have an int ``id`` and ``features``. Equal scores go to the smaller item.
    """
    items = items.select("id", "features", _length().alias("length"), F.lit(0.0).alias("floor"))
    longest = items.orderBy(F.desc("length"), "id").limit(max(n, FIRST_ITEMS)).collect()
    first = np.array([row["features"] for row in longest], "float32")
    nth = min(n, len(longest))
    enough = longest[nth - 1]["length"] if longest else 0.0

    def with_floor(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = np.array(frame["features"].tolist(), "float32")
            if not len(vectors) or not nth:
                continue
            floor = np.partition(vectors @ first.T, -nth, axis=1)[:, -nth].astype("float64")
            length = np.linalg.norm(vectors.astype("float64"), axis=1)
            floor -= SLACK * length * longest[0]["length"]
            needed = np.divide(floor, length, out=np.full(len(frame), enough), where=length > 0)
            yield frame.assign(floor=floor, needed=np.minimum(needed, enough))

    def hits(user_ids, user_vectors, floors, item_ids, item_vectors):
        """Of each user of a block, up to ``n`` items of another block that reach its floor."""
        u, i = np.frombuffer(user_ids, "int32"), np.frombuffer(item_ids, "int32")
        left = np.frombuffer(user_vectors, "float32").reshape(len(u), -1)
        scores = left @ np.frombuffer(item_vectors, "float32").reshape(len(i), -1).T
        least, rows, found = np.frombuffer(floors, "float32"), np.arange(len(u)), []
        for _ in range(min(n, len(i))):
            best = scores.argmax(axis=1)
            score = scores[rows, best]
            good = score >= least
            found += zip(u[good].tolist(), i[best[good]].tolist(), score[good].tolist())
            scores[rows, best] = -np.inf
        return found

    tasks = 4 * users.sparkSession.sparkContext.defaultParallelism
    schema = "id int, features array<float>, floor double, needed double"
    bounded = users.select("id", "features").mapInPandas(with_floor, schema)
    left = _blocks(bounded, "needed", tasks).alias("u")
    right = _blocks(items, "length", 1 + items.count() // ITEMS_PER_TASK).alias("i")
    pairs = left.join(right.hint("shuffle_replicate_nl"), F.col("i.most") >= F.col("u.least"))
    found = F.udf(hits, _HIT, useArrow=False)("u.ids", "u.vectors", "u.floors", "i.ids", "i.vectors")
    ranked = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (
        pairs.select(F.inline(found))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
    )
