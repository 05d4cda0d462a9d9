"""Near-duplicate documents by circulant MinHash.

A document is its set of word shingles. One random permutation scatters the shingles;
a second one, shifted by 0, 1, 2 and so on, gives one coordinate of the signature per
shift, so two permutations do the work of hundreds. Documents that agree in a whole
band of coordinates become candidates, and candidates are compared by their full sets.

No step makes all pairs of a group of copies. Equal sets are one node from the start. In
each bucket of candidates every member is compared with the smallest one, then with a few
chosen ones; after that, just the members still apart from most of their bucket are
compared with the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelens.llm.components import components
from engagelens.llm.storage import saved
from engagelens.llm.words import SPACED, Words, find_words, mixed, slices
from engagelens.sources.tables import read_table

#: Sets with this share of common shingles, in percent, are linked.
SIMILARITY = 80
#: With 60 bands of 7, a pair at the limit of 80 % is missed less than once in a million times.
BANDS = 60
ROWS = 7
SHINGLE = 5

#: One bit of this many coordinates makes a sketch. Two sketches differ in a tenth of
#: their bits at the limit of 80 %; by chance they are beyond MAX_DIFFERENT less than once
#: in ten million times, while a pair with 30 % in common nearly always is.
_SKETCH_BITS = 256
_MAX_DIFFERENT = 58

#: As many members of a bucket are compared with all others if most are not like its head.
CHOSEN = 16

#: Each shingle flips one of this many bits. Two sets differ in at least as many shingles as bits.
_PARITY_BITS = 2048

_UNIVERSE_BITS = 20
#: Shingles looked up at once, which bounds the memory for long texts.
_CHUNK = 1 << 14


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the second one at all its circular shifts."""
    random = np.random.Generator(np.random.PCG64(11))
    size, shifts = 1 << _UNIVERSE_BITS, BANDS * ROWS
    scatter = random.permutation(size)
    ranks = random.permutation(size).astype(np.uint32)
    ranks = np.concatenate([ranks, ranks[: shifts - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ranks, shifts)


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set one key per band, and its sketch."""
    scatter, shifted = _permutations()
    signatures = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for i, shingles in enumerate(sets):
        at = scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        parts = [shifted[at[k : k + _CHUNK]].min(axis=0) for k in range(0, len(at), _CHUNK)]
        signatures[i] = parts[0] if len(parts) == 1 else np.min(parts, axis=0)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(31) + signatures[:, row::ROWS])
    bits = np.packbits(signatures[:, :_SKETCH_BITS].astype(np.uint8) & 1, axis=1)
    return keys.view(np.int64), bits.view(np.int64)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle, an empty one none."""
    hashes = words.hashes(lower=True)
    at, keys = words.windows(hashes, size)
    bounds = np.searchsorted(at, words.first)
    sets = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    counts = words.counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            at, keys = words.windows(hashes, n)
            for i, k in zip(short, np.searchsorted(at, words.first[short]), strict=True):
                sets[i] = keys[k : k + 1]
    return sets


Batches = Iterator[pa.RecordBatch]


def _signer(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for rows, data, bounds in slices(batches, "text"):
            sets = shingle_sets(find_words(data, bounds, SPACED), size)
            some = [x for x in sets if len(x)]
            keys, bits = map(iter, _signatures(some))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(
                        [blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets],
                        pa.binary(),
                    ),
                    pa.array([next(keys) if len(x) else [] for x in sets], pa.list_(pa.int64())),
                    pa.array([next(bits) if len(x) else [] for x in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n", "set", "bands", "sketch"],
            )

    return run


def _parity(shingles: np.ndarray) -> np.ndarray:
    flips = np.bincount((shingles % np.uint64(_PARITY_BITS)).astype(np.int64), minlength=_PARITY_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _shingler(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for rows, data, bounds in slices(batches, "text"):
            sets = shingle_sets(find_words(data, bounds, SPACED), size)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                    pa.array([_parity(x) for x in sets], pa.list_(pa.int64())),
                ],
                names=["id", "shingles", "parity"],
            )

    return run


def _near(a: str, b: str) -> Column:
    """Whether the sets of two documents (n, sketch) can be similar enough."""
    sizes = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    parts = range(_SKETCH_BITS // 64)
    different = [
        F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in parts
    ]
    return (100 * sizes[0] >= SIMILARITY * sizes[1]) & (sum(different) <= _MAX_DIFFERENT)


def _enough(common: Column, x: Column, y: Column) -> Column:
    """Whether sets of sizes ``x`` and ``y`` with ``common`` shingles in common are linked."""
    return 100 * common >= SIMILARITY * (x + y - common)


def _few_differ(a: str, b: str) -> Column:
    """False only for documents (n, parity) whose sets differ in too many shingles to be linked."""
    bits = F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    different = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    return 100 * (both - different) >= SIMILARITY * (both + different)


def _placed(members: DataFrame, reached: DataFrame) -> DataFrame:
    """The members of buckets that are not yet all in one component.

    For each ``head`` there are the members of its buckets (``id``), their size and sketch
    (``own``), their component (``at``) and whether that is ``apart`` from the largest one among
    them. A bucket is ``scattered`` if the largest one has less than half of its members.
    """
    placed = members.join(reached.toDF("id", "at"), "id", "left")
    placed = saved(placed.select("id", "own", "head", F.coalesce("at", "id").alias("at")), "places")
    sizes = placed.groupBy("head", "at").agg(F.count("*").alias("size"))
    most = F.max_by("at", F.struct("size", "at")).alias("most")
    scattered = (2 * F.max("size") < F.sum("size")).alias("scattered")
    split = sizes.groupBy("head").agg(most, scattered, F.count("*").alias("n")).where("n > 1")
    placed = placed.join(split.select("head", "most", "scattered"), "head")
    return placed.withColumn("apart", F.col("at") != F.col("most")).drop("most")


def _with_chosen(placed: DataFrame) -> DataFrame:
    """Pairs of members and a few chosen ones in scattered buckets, picked by hash from those apart.

    If a third of the members are alike, all but one in 600 times one of them is chosen.
    """
    placed = placed.where("scattered")
    place = F.row_number().over(Window.partitionBy("head").orderBy(F.xxhash64("id"), "id"))
    chosen = placed.where("apart").withColumn("place", place).where(F.col("place") <= CHOSEN)
    chosen = chosen.select("head", F.col("id").alias("b"), F.col("own").alias("y"), F.col("at").alias("b_at"))
    members = placed.select("head", F.col("id").alias("a"), F.col("own").alias("x"), "at")
    pairs = members.join(chosen, "head").where((F.col("at") != F.col("b_at")) & _near("x", "y"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _rest(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of members that are ``placed`` in different components and may be linked.

    In a large group of copies, a text with many changes of its own may be apart from
    thousands that resemble it. Sketches and the parities of the sets tell nearly all
    pairs below the limit inside the join, so few full sets are fetched.
    """
    own = F.struct("own.*", "parity").alias("own")
    placed = placed.join(sets.select("id", "parity"), "id").select("head", "id", own, "at", "apart")
    left = placed.where("apart").select("head", F.col("id").alias("a"), F.col("own").alias("x"), "at")
    right = placed.toDF("head", "b", "y", "b_at", "b_apart")
    alike = (F.col("at") != F.col("b_at")) & _near("x", "y") & _few_differ("x", "y")
    pairs = left.join(right, "head").where(alike)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sets = sets.select("id", "shingles")
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .where(_enough(common, F.size("x"), F.size("y")))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE
) -> DataFrame:
    """For each row of ``docs`` its ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``shingle``-word shingles, A-Z in lower case,
    have at least SIMILARITY percent in common. ``component_id`` is the smallest key that
    can be reached over links, and ``kept`` marks the row that has it. Null, empty and
    wordless texts have an empty set and no links. Rows with the same key and text are
    one document and kept together; rows with a null key take part under the keys of
    others and are kept if there is none. Other columns are left out.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    signed = saved(
        rows.mapInArrow(
            _signer(shingle),
            f"id {kind}, n long, set binary, bands array<long>, sketch array<long>",
        ),
        "signatures",
    )
    classes = signed.where("set is not null").groupBy("set").agg(F.min("id").alias("node"))
    nodes = signed.join(classes.select("node", "set").toDF("id", "set"), ["id", "set"], "left_semi")
    buckets = nodes.select("id", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last"))
    members = buckets.join(heads.where("head != last").drop("last"), "bucket").where("id != head")
    sketches = nodes.select("id", F.struct("n", "sketch").alias("own"))
    members = saved(members.select("id", "head").distinct().join(sketches, "id"), "candidates")
    pairs = members.join(sketches.toDF("head", "first"), "head").where(_near("own", "first"))
    pairs = saved(pairs.select(F.col("id").alias("a"), F.col("head").alias("b")).distinct(), "pairs")

    # Written out, the keys have a known size: while they are few, no text is shuffled.
    candidates = saved(members.select("id").union(members.select("head")).distinct(), "candidate-keys")
    sets = rows.join(candidates, "id", "left_semi").mapInArrow(
        _shingler(shingle), f"id {kind}, shingles array<long>, parity array<long>"
    )
    sets = saved(sets, "shingles")
    links = saved(_linked(pairs, sets), "links")
    reached = components(links)

    # Others in a bucket may be alike although its head is not like any of them.
    placed = saved(_placed(members, reached), "placed")
    more = saved(_linked(saved(_with_chosen(placed), "pairs"), sets), "links")
    if not more.isEmpty():
        links = links.union(more)
        reached = components(links)
    # The few that are still apart from most of their bucket are compared with all in it.
    placed = saved(_placed(placed.select("id", "own", "head"), reached), "placed")
    more = saved(_linked(saved(_rest(placed, sets), "pairs"), sets), "links")
    if not more.isEmpty():
        reached = components(links.union(more))

    placed = classes.join(reached, "node", "left").select(
        "set", F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "id")
    return signed.join(placed, "set", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def keep_one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE
) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, and all others, columns unchanged.

    The row with the smallest key stays; one without a key only if the group has no other.
    Rows count one by one, so repeated rows are copies too, and texts that share a key
    are not mistaken for each other.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    # Written out, the numbers stay with their rows.
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    keys = rows.select("row", F.col(f"c{names.index(key)}").alias("key"))
    groups = near_duplicates(rows, "row", f"c{names.index(text)}", shingle)
    groups = saved(groups.select("row", "component_id").join(keys, "row"), "groups")
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    gone = saved(groups.select("row").join(first, "row", "left_anti"), "duplicates")
    left = rows.join(gone, "row", "left_anti")
    return left.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their pairs of neighbouring words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=2)
