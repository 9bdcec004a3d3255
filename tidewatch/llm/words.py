"""Vectorised word splitting and hashing of Arrow text columns.

Tasks that count, compare or look up words do so on 64-bit word keys. The
bytes of many texts lie in one Arrow buffer, so a prefix sum over that buffer
gives the key of every word, line or other span in it by one subtraction.
Equal spans have equal keys, whatever batch or executor they come from; two
different spans share a key with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes, which keeps the work arrays in the CPU caches.
RUN_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(chars: bytes) -> np.ndarray:
    """Lookup table of 256 booleans that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


NOT_SPACE = ~byte_set(WHITE_SPACE)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values[LOWER] if lower else values


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n; the longest table made so far is kept up to a few runs."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, 2 * RUN_BYTES)
    tables = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size <= 8 * RUN_BYTES:
        _powers = tuple(tables)
    return tuple(tables)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that any of their bits can be used alone."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextRun:
    """A few consecutive texts of an Arrow string column as one byte array; a null text counts as empty."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def keys(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit keys of the byte spans [start, end); `lower` ignores the case of A-Z."""
        power, inverse = _base_powers(len(self.data) + 1)
        if lower not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_byte_values(lower)[self.data] * power[: len(self.data)], out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    def spans(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each longest span of `member` bytes within a text, and the first span of each text.

        `member` is a table of 256 booleans. The third array has one entry more than there are texts.
        """
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = member[self.data]
        start = inside[1:] & ~inside[:-1]
        cut = self.bounds[1:-1]
        cut = cut[(cut > 0) & (cut < len(self.data))]
        split = cut[inside[cut] & inside[cut + 1]]
        start[split] = True
        ends = inside[:-1] & ~inside[1:]
        ends[split] = True
        start, end = np.flatnonzero(start), np.flatnonzero(ends)
        return start, end, np.searchsorted(start, self.bounds)

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


def text_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, TextRun]]:
    """Split a string column into runs of whole texts; yields the row number of each run's first text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + run_bytes, "right")) - 1)
        own = bounds[first : last + 1]
        yield first, TextRun(data[own[0] : own[-1]], own - own[0])
        first = last


def sequence_keys(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of the word sequences [start, end), where `keys` are word keys."""
    power, inverse = _base_powers(len(keys) + 1)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * power[: len(keys)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def windows(keys: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of `size` consecutive words within a text, and the number of each one's first word.

    `keys` are word keys, `first` the first word of each text as `TextRun.spans` gives them.
    """
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + keys[i : i + n]
    length = np.diff(first)
    left = np.repeat(first[1:], length)[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at
