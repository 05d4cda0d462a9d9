"""Whitening of embeddings: uncorrelated components of variance one.

The components are the leading eigenvectors of the covariance, which is never formed:
each product with it is a pass over the vectors in Spark, centred before multiplying.
Tasks return sums of the size of a few vectors, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.eigenpairs import leading_eigenpairs
from engagelens.llm.storage import saved
from engagelens.llm.vectors import finite, matrix, whole
from engagelens.sources.tables import read_table

COMPONENTS = 16
#: Rows handled at once, which bounds the memory of a task.
_ROWS = 4096

Batches = Iterator[pa.RecordBatch]


def _matrices(batches: Batches, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            rows = batch.slice(at, _ROWS)
            yield rows, matrix(rows.column("vector"), width)


def _summed(vectors: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``work`` makes of some vectors at a time."""
    shape = work(np.zeros((0, width), np.int64))
    kind = "long" if shape.dtype == np.int64 else "double"
    names = [f"c{i}" for i in range(shape.shape[1])]

    def run(batches: Batches) -> Batches:
        total = np.zeros_like(shape)
        for _, some in _matrices(batches, width):
            total += work(some)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), *map(pa.array, total.T)], names=["row", *names]
        )

    schema = ", ".join(["row long", *(f"{name} {kind}" for name in names)])
    sums = vectors.select("vector").mapInArrow(run, schema)
    out = np.zeros_like(shape)
    for row, *values in sums.groupBy("row").agg(*map(F.sum, names)).collect():
        out[row] = values
    return out


def whitened(
    vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = COMPONENTS
) -> DataFrame:
    """For each row and component its coordinate, in units of the component's deviation.

    ``vector`` holds whole numbers. Mean and covariance are those of the distinct vectors, so
    repeated ones count once. Returns ``key``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (squared distance of the row from the mean, times n
    squared; null if beyond a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (the largest difference between the covariance of the
    result and the identity).

    Rows with a null vector are left out, shorter vectors are filled up with zeros, and
    other columns are left out. Components without variance don't exist: alike vectors, a
    single one or an empty table give no rows. Sums over a column, times n, must fit a long.
    """
    rows = vectors.where(F.col(vector).isNotNull()).select(
        F.col(key).alias("key"), F.col(vector).alias("vector")
    )
    rows = saved(rows, "whitening-rows")
    fit = saved(rows.select("vector").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    kind = vectors.schema[key].dataType.simpleString()
    schema = (
        f"key {kind}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"
    )
    sums = _summed(fit, width, lambda x: x.sum(axis=0)[:, None])[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return _summed(fit, width, lambda x: centred(x).T @ (centred(x) @ columns)) / n

    axes, values, total, error = np.zeros((width, 0)), np.zeros(0), 0.0, 0.0
    if n > 1:
        total = _summed(fit, width, lambda x: (centred(x) ** 2).sum(keepdims=True)).item() / n
        values, axes = leading_eigenpairs(product, width, min(components, n - 1))
        some = values > 1e-12 * total
        values, axes = values[some], axes[:, some] / np.sqrt(values[some])
        if len(values):

            def squares(x: np.ndarray) -> np.ndarray:
                return (centred(x) @ axes).T @ (centred(x) @ axes)

            error = float(np.abs(_summed(fit, width, squares) / n - np.eye(len(values))).max())

    def run(batches: Batches) -> Batches:
        for some, x in _matrices(batches, width):
            far = n * x - sums
            size, k = len(some), len(values)
            beyond = (far.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((far**2).sum(axis=1), mask=beyond)
            each = pa.array(np.repeat(np.arange(size), k))
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("key").take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, n)),
                    deviation.take(each),
                    pa.array((centred(x) @ axes).ravel()),
                    pa.array(np.tile(values / (total or 1), size)),
                    pa.array(np.full(size * k, error)),
                ],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of all embeddings, in steps of 1/64 around a million."""
    rows = read_table(spark, data_dir, "embeddings").where(finite("embedding"))
    vector = F.transform(whole("embedding", 64), lambda x: x + 1_000_000)
    return whitened(rows.select("vec_id", vector.alias("vector")))
