"""Embeddings as vectors of whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether there is a vector without nulls, infinities and NaN; an empty one counts."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine, F.lit(False))


def whole(vector: str, steps: int) -> Column:
    """The entries in ``steps`` to the unit, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; zeros fill shorter ones up to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), lengths.max(initial=0) if width is None else width), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out
