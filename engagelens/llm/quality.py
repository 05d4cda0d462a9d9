"""Rejecting documents that repeat themselves.

Rolling hashes of runs of words, in several lengths, show which characters of a text
lie inside runs that the text has twice or more; repeated lines are measured in the
same way. A document goes when it has too few words, or when any of these shares
is above its limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from engagelens.llm.words import SPACED, Words, covered, find_words, per_text, repeated, slices
from engagelens.sources.tables import read_table

MIN_WORDS = 20
#: A run of this many words found twice counts as repeated text.
BASE_RUN = 8
#: Largest share, in percent, of words inside repeated runs of BASE_RUN words.
MAX_REPEATED_WORDS = 30
#: Largest share, in percent, of word characters inside repeated runs, by length of the run.
MAX_REPEATED_CHARS = {5: 45, 10: 35, 20: 30}
#: Largest share, in percent, of word characters inside lines that occur twice or more.
MAX_REPEATED_LINE_CHARS = 50

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Bytes that begin a character; the others continue one.
_CHARACTER = (np.arange(256) & 0xC0) != 0x80

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_VERDICT = "base_failed boolean, kept boolean"


def _repeated_words(words: Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a run of ``n`` words that their text has twice or more."""
    at, keys = words.windows(hashes, n)
    twice = at[repeated(keys + words.text_of[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))]
    return covered(len(hashes), twice, twice + n)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines equal to an earlier one, and word characters in all lines that occur twice or more."""
    seen: dict[bytes, int] = {}
    for line in text.split(b"\n"):
        seen[line] = seen.get(line, 0) + 1
    again = characters = 0
    for line, n in seen.items():
        if n > 1 and line.strip():
            again += n - 1
            characters += n * sum(len(x.decode("utf-8", "replace")) for x in line.split())
    return again, characters


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and verdicts of the texts lying in ``data`` between ``bounds``."""
    words = find_words(data, bounds, SPACED)
    hashes = words.hashes()
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(SPACED[data] & _CHARACTER[data], out=characters[1:])
    sizes = characters[words.ends] - characters[words.starts]
    total = per_text(sizes, words.first)
    raw = data.tobytes()
    lines = np.array([_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    n_repeat = per_text(_repeated_words(words, hashes, BASE_RUN), words.first)
    failed = (words.counts < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_WORDS * words.counts)
    kept = ~failed & (100 * lines[:, 1] <= MAX_REPEATED_LINE_CHARS * total)
    for n, most in MAX_REPEATED_CHARS.items():
        inside = per_text(sizes * _repeated_words(words, hashes, n), words.first)
        kept &= 100 * inside <= most * total
    return {
        "n_words": words.counts,
        "word_chars": total,
        "n_symbols": per_text(_SYMBOL[data], bounds),
        "n_dup_lines": lines[:, 0],
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": kept,
    }


def _measurer(key: str, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, text):
            found = measure(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), *map(pa.array, found.values())], names=[key, *found]
            )

    return run


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``, under its ``key``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text.
    ``base_failed`` is the plain rule on short texts and repeated runs of eight words;
    ``kept`` also asks for the limits on characters in repeated runs and lines.
    A null or empty text has no words and fails. Repeated rows and null keys are
    reported row by row; other columns, whatever their names, are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        _measurer(key, text), f"`{key}` {kind}, {_COUNTS}, {_VERDICT}"
    )


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``repetition_report`` keeps, all columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, text):
            yield rows.filter(pa.array(measure(data, bounds)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition_report(read_table(spark, data_dir, "documents"))
