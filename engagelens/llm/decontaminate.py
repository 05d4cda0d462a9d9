"""Finding and removing passages of benchmark items in training documents.

A suffix automaton of the items reads the words of each document and knows at every
word how long a passage of some item ends there. Passages of at least ``WINDOW`` words
are hits, and so are items that are shorter but occur whole.

The automaton lies in each Python worker, so its size is bounded: a larger benchmark
is cut into blocks of ``BLOCK_WORDS`` words, and the documents pass each block in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from engagelens.llm.automaton import SuffixAutomaton
from engagelens.llm.storage import saved
from engagelens.llm.words import (
    ALPHANUMERIC, Words, covered, find_words, mixed, per_text, slices,
)
from engagelens.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 200_000
#: A document with a larger share of its words in benchmark passages, in percent, is dropped whole.
MAX_COVERAGE = 50

_FILTER_BITS = 22


class Items:
    """Benchmark items ready to be looked for; ``rows`` are pairs of item id and text."""

    def __init__(self, rows: list[tuple[str | None, str | None]], window: int) -> None:
        self.names = [name for name, _ in rows]
        words = _words_of([text for _, text in rows])
        hashes = words.hashes(lower=True)
        numbers = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.automaton = SuffixAutomaton(enumerate(x.tolist() for x in numbers), window)
        self.shortest = min([window, *(len(x) for x in numbers if len(x))])
        at, pairs = words.windows(hashes, 2)
        self.pairs = np.zeros(1 << _FILTER_BITS, bool)
        self.pairs[pairs >> np.uint64(64 - _FILTER_BITS)] = True
        self.words = np.zeros(1 << _FILTER_BITS, bool)
        self.words[mixed(hashes) >> np.uint64(64 - _FILTER_BITS)] = True

    def _runs(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words in which a window may lie: all their neighbours are neighbours in items too."""
        if self.shortest == 1:
            known, least = self.words[mixed(hashes) >> np.uint64(64 - _FILTER_BITS)], 1
        else:
            known, least = np.zeros(len(hashes), bool), self.shortest - 1
            at, pairs = words.windows(hashes, 2)
            known[at] = self.pairs[pairs >> np.uint64(64 - _FILTER_BITS)]
        # A run ends with its text, whatever the next one begins with.
        before, after = np.zeros(len(known) + 1, bool), np.zeros(len(known) + 1, bool)
        before[1:], after[:-1] = known, known
        before[words.first] = after[words.first] = False
        starts, ends = np.flatnonzero(known & ~before[:-1]), np.flatnonzero(known & ~after[1:]) + 1
        long = ends - starts >= least
        extra = self.shortest > 1
        yield from zip(starts[long].tolist(), (ends[long] + extra).tolist(), strict=True)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, dict[int, set[int]]]:
        """First and last words of all matches, and the items found, by text."""
        hashes = words.hashes(lower=True)
        starts: list[int] = []
        ends: list[int] = []
        items: dict[int, set[int]] = {}
        text_of = words.text_of
        for a, b in self._runs(words, hashes):
            for start, end, found in self.automaton.matches(hashes[a:b].tolist()):
                starts.append(a + start)
                ends.append(a + end)
                items.setdefault(int(text_of[a + start]), set()).update(found)
        return np.array(starts, np.int64), np.array(ends, np.int64), items


def _words_of(texts: list[str | None]) -> Words:
    raw = [(x or "").encode() for x in texts]
    bounds = np.cumsum([0, *map(len, raw)])
    return find_words(np.frombuffer(b"".join(raw), np.uint8), bounds, ALPHANUMERIC)


def _block_count(benchmark: DataFrame, text: str, block_words: int) -> int:
    # A text has at most half as many words as characters, rounded up.
    size = F.ceil(F.coalesce(F.length(text), F.lit(0)) / 2)
    return max(1, -(-(benchmark.agg(F.sum(size)).first()[0] or 0) // block_words))


def item_blocks(
    benchmark: DataFrame, item: str, text: str, window: int, block_words: int
) -> Iterator[Items]:
    """The benchmark in blocks of about ``block_words`` words; at least one, if only an empty one."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    # Repeated rows would all fall into one block.
    rows = rows.distinct()
    blocks = _block_count(rows, "text", block_words)
    if blocks == 1:
        yield Items([tuple(x) for x in rows.collect()], window)
        return
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for k in range(blocks):
        yield Items([tuple(x) for x in rows.where(block == k).collect()], window)


Batches = Iterator[pa.RecordBatch]


def _marker(key: str, text: str, items: Items, first: bool) -> Callable[[Batches], Batches]:
    """Adds the matches of ``items`` to those of earlier blocks."""

    def run(batches: Batches) -> Batches:
        for rows, data, bounds in slices(batches, text):
            words = find_words(data, bounds, ALPHANUMERIC)
            starts, ends, found = items.find(words)
            spans: dict[int, list[int]] = {}
            text_of = words.text_of
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                i = int(text_of[start])
                base = int(words.first[i])
                spans.setdefault(i, []).extend((start - base, end - base))
            n = rows.num_rows
            before = [[]] * n if first else rows.column("spans").to_pylist()
            known = [[]] * n if first else rows.column("items").to_pylist()
            names = [
                sorted({*known[i], *(items.names[k] for k in found.get(i, ()))} - {None})
                for i in range(n)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(key),
                    rows.column(text),
                    pa.array(words.counts),
                    pa.array([[*before[i], *spans.get(i, ())] for i in range(n)], pa.list_(pa.int64())),
                    pa.array(names, pa.list_(pa.string())),
                ],
                names=[key, text, "n_words", "spans", "items"],
            )

    return run


def _hit_counter(key: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for rows in batches:
            hit = [
                int(covered(max(x), np.array(x[::2]), np.array(x[1::2])).sum()) if x else 0
                for x in rows.column("spans").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), rows.column("n_words"), pa.array(hit, pa.int64()), rows.column("items")],
                names=[key, "n_words", "n_hit", "items"],
            )

    return run


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """For every row of ``docs`` its words, those inside benchmark passages, and the items found.

    Words are runs of letters and digits, without regard to the case of A-Z. Null and
    empty texts have none; null or wordless items are never found, and items without an
    id add hits but no name. Items that share an id count once. Repeated rows are
    reported row by row, and other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, `{text}` string, n_words long, spans array<long>, items array<string>"
    found = docs.select(key, text)
    first = True
    for items in item_blocks(benchmark, item, item_text, window, block_words):
        if not first:
            found = saved(found, "benchmark-hits")
        found = found.mapInArrow(_marker(key, text, items, first), schema)
        first = False
    return found.select(key, "n_words", "spans", "items").mapInArrow(
        _hit_counter(key), f"`{key}` {kind}, n_words long, n_hit long, items array<string>"
    )


def _without(text: str, words: Words, hit: np.ndarray) -> str:
    """``text`` without those of its ``words`` that are ``hit``, and what lies between them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    raw, kept, at = text.encode(), [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(raw[at : words.starts[a]])
        at = words.ends[b - 1]
    return b"".join([*kept, raw[at:]]).decode()


def clean_text(text: str, items: Items, max_coverage: int) -> str | None:
    """``text`` without benchmark passages, or null if they cover more than ``max_coverage`` percent.

    Taking a passage out can bring words together that form another one, so the text
    is searched again until none is left.
    """
    total = None
    removed = 0
    while True:
        words = _words_of([text])
        total = len(words.starts) if total is None else total
        starts, ends, _ = items.find(words)
        if not len(starts):
            return text
        hit = covered(len(words.starts), starts, ends)
        removed += int(hit.sum())
        if 100 * removed > max_coverage * total:
            return None
        text = _without(text, words, hit)


def _cutter(batches: Batches) -> Batches:
    """Cuts the marked spans out of the texts and counts the words that this takes."""
    for rows in batches:
        texts, counts = [], []
        for text, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist(), strict=True):
            words = _words_of([text])
            hit = covered(len(words.starts), np.array(spans[::2]), np.array(spans[1::2]))
            texts.append(_without(text, words, hit))
            counts.append(int(hit.sum()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("row"), pa.array(texts, pa.string()), rows.column("n_words"), pa.array(counts, pa.int64())],
            names=["row", "text", "n_words", "n_hit"],
        )


def _remove_blocks(
    docs: DataFrame, text: str, blocks: Callable[[], Iterator[Items]], max_coverage: int
) -> DataFrame:
    """``docs`` without passages of any of the ``blocks``, as if they were one.

    All blocks are searched before anything is cut. Texts that were cut are searched
    again by all of them, until none has a passage left.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    body = f"c{names.index(text)}"
    others = [F.col(name) for name in plain.columns if name != body]
    row = F.struct(*others, F.lit(0).cast("long").alias("removed")).alias("row")
    left = plain.select(row, F.col(body).alias("text"))
    base = StructType().add("row", left.schema["row"].dataType).add("text", StringType()).add("n_words", LongType())
    marks = StructType([*base]).add("spans", ArrayType(LongType())).add("items", ArrayType(StringType()))
    counts = StructType([*base]).add("n_hit", LongType())
    done = None
    while done is None or not left.isEmpty():
        for k, items in enumerate(blocks()):
            left = saved(left.mapInArrow(_marker("row", "text", items, k == 0), marks), "benchmark-hits")
        clean = left.where("size(spans) = 0").select("row", "text")
        done = clean if done is None else done.union(clean)
        cut = left.where("size(spans) > 0").mapInArrow(_cutter, counts)
        removed = F.col("row.removed") + F.col("n_hit")
        # What earlier rounds took counts as well, out of the words that the text had at first.
        cut = cut.where(100 * removed <= max_coverage * (F.col("row.removed") + F.col("n_words")))
        left = saved(cut.select(F.col("row").withField("removed", removed).alias("row"), "text"), "without-benchmark")
    return done.select(
        *[(F.col("text") if name == text else F.col(f"row.c{i}")).alias(name) for i, name in enumerate(names)]
    )


def remove_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    max_coverage: int = MAX_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` without benchmark passages, all columns as they were.

    Passages are cut out of their texts; a row with more than ``max_coverage`` percent
    of its words in passages goes, however the benchmark is cut into blocks. Rows without passages,
    null texts included, stay exactly as they are.
    """

    def cleaner(items: Items) -> Callable[[Batches], Batches]:
        def run(batches: Batches) -> Batches:
            for rows, data, bounds in slices(batches, text):
                _, _, found = items.find(find_words(data, bounds, ALPHANUMERIC))
                if found:
                    texts = rows.column(text).to_pylist()
                    keep = np.ones(len(texts), bool)
                    for i in found:
                        texts[i] = clean_text(texts[i], items, max_coverage)
                        keep[i] = texts[i] is not None
                    at = rows.schema.get_field_index(text)
                    rows = rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))
                    rows = rows.filter(pa.array(keep))
                yield rows

        return run

    def blocks() -> Iterator[Items]:
        return item_blocks(benchmark, item, item_text, window, block_words)

    if _block_count(benchmark, item_text, block_words) > 1:
        return _remove_blocks(docs, text, blocks, max_coverage)
    return docs.mapInArrow(cleaner(next(blocks())), docs.schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items found as count and digest."""
    hits = benchmark_hits(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
