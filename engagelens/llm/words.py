"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Every separator used here is ASCII, so splitting the bytes gives the same words as
splitting the characters. Texts are handled in slices of a few megabytes, which
bounds the memory of a task however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
SPACED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums and parts of them are random too."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2 and so on."""
    out = np.full(size, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i``
    are those from ``first[i]`` up to ``first[i + 1]``, its bytes those from
    ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        codes = (_LOWER_CODES if lower else _CODES)[self.data]
        np.cumsum(codes * _powers(_BASE, size), out=sums[1:])
        # Dividing by the power of the first byte makes a word's hash the same everywhere.
        inside = (sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, size)[self.starts]
        return mixed(inside + (self.ends - self.starts).astype(np.uint64))

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``n`` words within one text."""
        total = len(hashes)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        rolled = np.zeros(total - n + 1, np.uint64)
        for i in range(n):
            rolled = rolled * _BASE + hashes[i : total - n + 1 + i]
        last = np.repeat(self.first[1:], self.counts)[: total - n + 1]
        at = np.flatnonzero(np.arange(total - n + 1) + n <= last)
        return at, mixed(rolled[at])


def find_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> Words:
    """Split the texts lying in ``data`` between ``bounds`` into words of a ``kind``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about ``limit`` bytes of text, with those bytes and the bounds of each text.

    A null text has no bytes. A longer text makes a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(buffer or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            bounds = offsets[at : to + 1]
            yield batch.slice(at, to - at), data[bounds[0] : bounds[-1]], bounds - bounds[0]
            at = to


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any span from ``starts`` up to ``ends``."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the ``keys`` occur at least twice."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out
