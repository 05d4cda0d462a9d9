"""Sampling and splitting.

Spark's own sampler (``sample``) is seeded but its picks depend on partitioning.
The keyed forms decide each row from a hash of its key (see
``functions.hashing``), so they are reproducible under any partitioning and row
order, and rows sharing a key are kept or dropped together. Both are filters, so
they run in the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.functions.hashing import BUCKETS, bucket, key_text


def sample_seeded(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: every row kept with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_keyed(
    df: DataFrame, key_cols, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Rows whose key bucket is below ``fraction`` of the buckets."""
    b = bucket(key_text(*key_cols), seed)
    return df.where(b < F.lit(int(round(fraction * BUCKETS))))


def split_keyed(
    df: DataFrame,
    key_cols,
    weights=(0.8, 0.2),
    names=("train", "test"),
    seed: int = 42,
    part: str = "part",
) -> DataFrame:
    """Add ``part`` naming the split of every row by its key bucket.

    Buckets are cut in proportion to ``weights``; every row lands in exactly one part.
    """
    total = float(sum(weights))
    b = bucket(key_text(*key_cols), seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(int(round(acc * BUCKETS)))
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(b < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(part, expr)


def split_parts(df: DataFrame, key_cols, weights=(0.8, 0.2), seed: int = 42) -> list:
    """The keyed split as one DataFrame per part, in the order of ``weights``."""
    names = [f"p{i}" for i in range(len(weights))]
    tagged = split_keyed(df, key_cols, weights, names, seed, part="__part")
    return [tagged.where(F.col("__part") == n).drop("__part") for n in names]


def sample(df: DataFrame, fraction: float = 0.01, seed: int = 42, key=None) -> DataFrame:
    """Sample without replacement: Spark's seeded sampler, or keyed when ``key`` is given.

    ``key`` is a column name or a list of them; keyed samples do not depend on
    partitioning.
    """
    if key is None:
        return sample_seeded(df, fraction, seed)
    return sample_keyed(df, [key] if isinstance(key, str) else list(key), fraction, seed)


def split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key=None) -> list:
    """Split into parts by ``weights``: Spark's ``randomSplit``, or keyed when ``key`` is given."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    return split_parts(df, [key] if isinstance(key, str) else list(key), weights, seed)
