"""Results of repeated text pieces, worked out once per worker.

Words and word parts recur, so a function of a piece is only run for pieces
that the worker has not met lately. What is kept is bounded by `capacity`.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Longer runs of texts repeat more pieces, which are then looked up once.
RUN_BYTES = 2 << 20
# make(numbers of the missing pieces) -> (values per piece, all values in one array)
Make = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def in_slices(function: Callable[..., pa.Array], *columns: pa.Array, rows: int = 512) -> pa.Array:
    """function(*columns), worked out for a few rows at a time, so that its work arrays stay small."""
    starts = range(0, max(1, len(columns[0])), rows)
    return pa.concat_arrays([function(*(c.slice(i, rows) for c in columns)) for i in starts])


def gather(flat: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ranges flat[begin : begin + length], one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(begin - (ends - length), length) + np.arange(total)]


class PieceStore:
    """Values of pieces by their 64-bit keys."""

    def __init__(self, dtype, capacity: int = 500_000):
        self.dtype, self.capacity = dtype, capacity
        self._clear()

    def _clear(self) -> None:
        self._keys, self._slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # in order of key
        self._begin, self._length = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self._flat, self._used = np.zeros(4096, self.dtype), 0

    def _reserve(self, name: str, size: int) -> None:
        old = getattr(self, name)
        if size > len(old):
            new = np.zeros(max(size, 2 * len(old)), old.dtype)
            new[: len(old)] = old
            setattr(self, name, new)

    def values(self, keys: np.ndarray, make: Make) -> tuple[np.ndarray, np.ndarray]:
        """Values per piece and all values in order, for pieces with the given keys.

        `make` gets the numbers of one piece for each key that is not kept yet.
        """
        distinct, at, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > self.capacity:
            self._clear()
        place = np.searchsorted(self._keys, distinct)
        slots = np.full(len(distinct), -1)
        inside = np.flatnonzero(place < len(self._keys))
        inside = inside[self._keys[place[inside]] == distinct[inside]]
        slots[inside] = self._slot[place[inside]]
        new = np.flatnonzero(slots < 0)
        if len(new):
            length, flat = make(at[new])
            slots[new] = np.arange(len(self._keys), len(self._keys) + len(new))
            self._keys = np.insert(self._keys, place[new], distinct[new])
            self._slot = np.insert(self._slot, place[new], slots[new])
            self._reserve("_begin", len(self._slot))
            self._reserve("_length", len(self._slot))
            self._reserve("_flat", self._used + len(flat))
            self._begin[slots[new]] = self._used + np.cumsum(length) - length
            self._length[slots[new]] = length
            self._flat[self._used : self._used + len(flat)] = flat
            self._used += len(flat)
        slots = slots[back]
        return self._length[slots], gather(self._flat, self._begin[slots], self._length[slots])
