"""Mixing sources to target weights by dependent rounding.

Each source gets a share of the mix, so each of its documents is due a fractional
number of copies. The whole part is taken as it is. The fractions are rounded in
pairs: one document of a pair hands mass to the other, by a random draw, until one of
the two is whole, and the rest meets the next document. This keeps the sum of the
copies, where independent draws would let it wander. Pairs are neighbours in size,
so the words taken stay near the target as well.

Blocks of documents are rounded side by side; the one fraction that each block leaves
goes on to a block of such leftovers, until a source has a single one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelens.llm.storage import saved
from engagelens.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and no document, is taken more often than this.
MAX_REPEATS = 3
#: Documents rounded in one block.
BLOCK_ROWS = 5_000
SEED = 42

_WORDS = r"[^\x20\x09-\x0D]+"
_NEARLY = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source its ``source_size``, rows and ``target``, from (source, size) rows.

    The targets add up to the size of all sources, in proportion to their weights, but
    none is above ``max_repeats`` times its source; what that cuts off goes to the
    others by weight. In the order in which sources reach their caps, the level at
    which the rest share what is left is found with running sums. Sources are few:
    they are the entries of a mix.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n")
    )
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    cap = max_repeats * F.col("source_size")
    sources = sources.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
    by_cap = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    left = everything - F.coalesce(F.sum(cap).over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    target = F.least(cap.cast("double"), level * F.col("weight"))
    return sources.select("source", "source_size", "n", F.coalesce(target, F.lit(0.0)).alias("target"))


def _round_block(rows: pa.Table) -> pa.Table:
    """Round the fractions of one block; all but one row, among the smallest, end up whole."""
    rows = rows.sort_by([("size", "descending"), ("order", "ascending")])
    parts, draws = rows["part"].to_pylist(), rows["draw"].to_pylist()
    copies = rows["copies"].to_pylist()
    held = 0
    for i in range(1, len(parts)):
        both = parts[held] + parts[i]
        if both < 1 - _NEARLY:
            winner, loser = (i, held) if draws[i] * both < parts[i] else (held, i)
            parts[winner], parts[loser] = both, 0.0
        else:
            first = draws[i] * (2 - both) < 1 - parts[i]
            winner, loser = (held, i) if first else (i, held)
            copies[winner] += 1
            parts[winner], parts[loser] = 0.0, both - 1 if both - 1 > _NEARLY else 0.0
            winner = loser
        held = winner
    if rows["blocks"][0].as_py() == 1 and parts[held] > 0:
        copies[held] += draws[held] < parts[held]
        parts[held] = 0.0
    rows = rows.set_column(rows.schema.get_field_index("copies"), "copies", pa.array(copies, pa.int64()))
    return rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(parts, pa.float64()))


def _draw(*seeds: int) -> F.Column:
    """A number from 0 up to 1 that depends on the row alone, so that reruns agree."""
    code = F.xxhash64("order", *map(F.lit, seeds))
    return F.shiftrightunsigned(code, 11) / F.lit(float(1 << 53))


def mix_copies(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
    order: Column | None = None,
) -> DataFrame:
    """For each row of ``docs`` how many ``copies`` the mix takes of it.

    Returns ``key``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``. Rows without a source form one source, which comes last in the order
    of names. Null, empty and wordless texts have size 0 and no copies. Repeated rows
    are drawn row by row. Draws depend on ``order``, a number for each row, which is a
    hash of the key if not given. Other columns are left out.
    """
    sizes = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"),
        (F.xxhash64(key) if order is None else order).alias("order"),
    )
    sizes = saved(sizes, "document-sizes")
    targets = saved(source_targets(sizes, weights, max_repeats), "source-targets")
    due = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("key", "d.source", "size", "source_size", "target", "n", "order", due.alias("due"))
        .withColumn("copies", F.floor(F.col("due") + _NEARLY))
        .withColumn("part", F.greatest(F.col("due") - F.col("copies"), F.lit(0.0)))
        .withColumn("part", F.when(F.col("part") > _NEARLY, F.col("part")).otherwise(0.0))
        .withColumn("blocks", F.ceil(F.col("n") / block_rows))
        .drop("n", "due")
    )
    done = rows.where("part = 0").drop("blocks", "order")
    open_rows = rows.where("part > 0")
    blocks = targets.agg(F.max(F.ceil(F.col("n") / block_rows))).first()[0] or 0
    level = 0
    while blocks:
        level += 1
        ready = open_rows.withColumn("draw", _draw(seed, level)).withColumn(
            "block", F.pmod(F.xxhash64("order", F.lit(-level)), "blocks")
        )
        rounded = ready.groupBy("source", "block").applyInArrow(_round_block, ready.schema)
        rounded = saved(rounded, "rounded")
        done = done.union(rounded.where("part = 0").select(done.columns))
        open_rows = rounded.where("part > 0").drop("draw", "block")
        open_rows = open_rows.withColumn("blocks", F.ceil(F.col("blocks") / block_rows))
        blocks = -(-blocks // block_rows) if blocks > 1 else 0
    return done.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies"
    )


def mixed_documents(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with ``copy`` counting from 1.

    Each row is taken by itself, also if it has no key or shares it with others. A column of
    ``docs`` that is called ``copy`` is replaced.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    # Written out, the numbers stay with their rows.
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    own, origin, body = (f"c{names.index(name)}" for name in (key, source, text))
    # Unlike the numbers, keys and texts do not depend on how the rows are laid out.
    order = F.when(F.col(own).isNull(), F.xxhash64(body)).otherwise(F.xxhash64(own))
    copies = mix_copies(rows, "row", origin, body, order=order).where("copies > 0").select("row", "copies")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    kept = [F.col(f"c{i}").alias(name) for i, name in enumerate(names) if name != "copy"]
    return rows.join(copies, "row").select(*kept, copy)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repeats counted."""
    mix = mix_copies(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
