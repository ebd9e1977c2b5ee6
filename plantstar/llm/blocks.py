"""Vectorised views of many texts at once: their bytes, words, lines and hashes.

A column of texts arrives from Spark in Arrow batches. ``text_slices`` cuts the
batches so that numpy works on a few megabytes at a time, and ``TextBlock``
finds words, lines and rolling hashes in one slice without a Python loop over
texts. A null text counts as an empty one. One text is never split, so a slice
needs memory in proportion to the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
LONG_RUN = 1 << 10
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
SMALL_LETTERS = np.arange(256, dtype=np.uint8)
SMALL_LETTERS[65:91] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, from a table that grows on demand."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each value (the splitmix64 finaliser)."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums of symbol * BASE**position modulo 2**64, for ``span_hashes``."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(symbols)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of symbols start..end; equal spans hash equally wherever they lie."""
    return (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most ``limit`` bytes, or one row."""
    for batch in batches:
        ends = _text_buffers(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class TextBlock:
    """The texts of one slice as one run of UTF-8 bytes, ``offsets`` marking where rows start."""

    def __init__(self, texts: pa.Array, small_letters: bool = False):
        self.data, self.offsets = _text_buffers(texts)
        if small_letters:
            self.data = SMALL_LETTERS[self.data]
        self.rows = len(self.offsets) - 1

    @cached_property
    def prefix(self) -> np.ndarray:
        return prefix_hashes(self.data)

    @cached_property
    def spaces(self) -> np.ndarray:
        return IS_SPACE[self.data]

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, position, "right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every run of bytes other than ASCII white space."""
        return self._runs(self.spaces)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every non-empty line."""
        return self._runs(self.data == 10)

    def _runs(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edge = np.zeros(len(gap) + 1, bool)
        edge[self.offsets] = True
        inside = ~gap
        start, end = inside.copy(), inside.copy()
        start[1:] &= gap[:-1] | edge[1:-1]
        end[:-1] &= gap[1:] | edge[1:-1]
        begin = np.flatnonzero(start)
        return begin, np.flatnonzero(end) + 1, self.row_of(begin)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        start, end, _ = self.words
        return self.run_hashes(start, end)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each row's first word, and the number of words last."""
        return np.searchsorted(self.words[0], self.offsets)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each row has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def tally(self, rows: np.ndarray) -> np.ndarray:
        """How often each row occurs in ``rows``."""
        return np.bincount(rows, minlength=self.rows)

    def run_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each run, wherever it lies."""
        hashes = mix(span_hashes(self.prefix, start, end) + (end - start).astype(np.uint64))
        # Polynomials modulo 2**64 cannot tell some regular strings of this length apart.
        for k in np.flatnonzero(end - start >= LONG_RUN).tolist():
            hashes[k] = xxhash.xxh3_64_intdigest(self.data[start[k]:end[k]])
        return hashes


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First index, row and hash of every run of ``width`` items that stays within one row."""
    n = max(0, len(hashes) - width + 1)
    at = np.flatnonzero(rows[:n] == rows[width - 1:width - 1 + n]) if n else np.zeros(0, np.int64)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[at + k]
    return at, rows[at], mix(total)


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the items whose (row, hash) occurs more than once, and of those that occur earlier."""
    order = np.lexsort((hashes, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, later = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    later[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, later
