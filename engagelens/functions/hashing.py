"""Hash buckets that make sampling and splitting independent of partitioning.

A row's bucket is computed from its key alone: the first 8 hex digits of the
lower-case hex MD5 of ``'<seed>:<key>'`` (UTF-8), read as an integer, modulo
10,000. Spark's ``md5`` and ``conv`` are built-ins, so the rule runs in the JVM and
any engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def key_text(*parts, separator: str = ":") -> Column:
    """Join key parts as text; a null part counts as the empty string."""
    cols = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(""))
        for p in parts
    ]
    return F.concat_ws(separator, *cols)


def bucket(key: Column, seed: int = 42) -> Column:
    """Bucket 0..9,999 of a key text under a seed."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(BUCKETS)
