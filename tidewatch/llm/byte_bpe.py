"""Byte-level BPE: texts to token ids and back, on padded numpy matrices.

A text is cut into pieces by the split rule of the vocabulary. Pieces of one
length form a matrix with a row each. In every round each row merges its
leftmost pair of least rank and closes the gap; rows without a pair left go.
Pair ranks come from a hash table that looks up a whole column at a time.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.pieces import RUN_BYTES, PieceStore, gather, in_slices
from tidewatch.llm.words import TextRun, text_runs

NO_PAIR = np.int32(2**31 - 1)
LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters that the split rule keeps with an apostrophe before them.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
# Longer pieces merge all places of their least pair at once, which gives the same ids in fewer rounds.
LONG_PIECE = 128


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    first = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(sys.maxunicode + 1)], np.uint8)
    first[WHITE_SPACE] = SPACE
    return first


def split_pieces(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the pieces of a run start, and the first piece of each text (one entry more).

    A piece is an apostrophe with one of SUFFIXES; or a run of letters, of
    numbers or of other characters, with one blank before it if there is one;
    or white space, of which the last character before other text stands apart.
    """
    size = len(run.data)
    if not size:
        return np.zeros(0, np.int64), np.zeros(len(run.bounds), np.int64)
    lead = np.flatnonzero((run.data & 0xC0) != 0x80)
    text = np.frombuffer(run.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _character_kinds()[text]
    n = len(text)
    bounds = np.searchsorted(lead, run.bounds)
    opens = np.zeros(n + 4, bool)  # starts a text
    opens[bounds] = True
    turn = np.ones(n + 4, bool)
    turn[1:n] = (kind[1:] != kind[:-1]) | opens[1:n]
    start = turn.copy()
    last = np.flatnonzero((kind == SPACE) & turn[1 : n + 1] & ~opens[1 : n + 1])  # white space before other text
    start[last] = True
    start[last[text[last] == 0x20] + 1] = False
    padded = np.concatenate([text, np.zeros(4, np.uint32)])
    quote = np.flatnonzero((text == ord("'")) & start[:n] & turn[1 : n + 1] & ~opens[1 : n + 1])
    for suffix in SUFFIXES:
        at = quote
        for i, letter in enumerate(suffix, 1):
            at = at[(padded[at + i] == ord(letter)) & ~opens[at + i]]
        start[at + 1] = False
        start[at + 1 + len(suffix)] = True
    start = np.flatnonzero(start[:n])
    return lead[start], np.searchsorted(start, bounds)


class PairTable:
    """Open-addressing hash table from two token ids to the id of their merger, which is its rank."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(np.ceil(np.log2(3 * len(pairs) + 1)))))
        size = 1 << int(64 - self.shift)
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NO_PAIR, np.int32)
        place, todo = self._place(pairs), np.arange(len(pairs))
        while len(todo):
            free = todo[self.keys[place[todo]] < 0]
            _, first = np.unique(place[free], return_index=True)
            taken = free[first]
            self.keys[place[taken]], self.values[place[taken]] = pairs[taken], merged[taken]
            todo = todo[self.keys[place[todo]] != pairs[todo]]
            place[todo] = (place[todo] + 1) % size

    def _place(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        place = self._place(pairs)
        found = self.keys[place]
        out = np.where(found == pairs, self.values[place], NO_PAIR)
        todo = np.flatnonzero((found != pairs) & (found >= 0))
        while len(todo):
            place[todo] = (place[todo] + 1) % len(self.keys)
            found = self.keys[place[todo]]
            hit = found == pairs[todo]
            out[todo[hit]] = self.values[place[todo[hit]]]
            todo = todo[~hit & (found >= 0)]
        return out.reshape(left.shape)


class BytePairEncoder:
    """Encodes and decodes with a table of token bytes and ranks; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        self.table = PairTable(np.array(pairs, np.int64), np.array(merged, np.int32))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_begin = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.store = PieceStore(np.int32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"store": PieceStore(np.int32)}

    @classmethod
    def from_text(cls, lines: bytes) -> BytePairEncoder:
        """Read lines of a token in base64, a blank and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token})

    def _merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of equal length; returns tokens per row and the padded matrix."""
        done, count = ids.copy(), np.full(len(ids), ids.shape[1])
        if ids.shape[1] < 2:
            return count, done
        row, ranks = np.arange(len(ids)), self.table.ranks(ids[:, :-1], ids[:, 1:])
        width = ids.shape[1]
        while len(row):
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(row)), at]
            stop = rank == NO_PAIR
            if stop.any():
                done[row[stop], :width], count[row[stop]] = ids[stop], width
                go = ~stop
                row, ids, ranks, at, rank = row[go], ids[go], ranks[go], at[go], rank[go]
                if not len(row):
                    break
            each = np.arange(len(row))
            ids[each, at] = rank  # the id of a merged token is its rank
            width -= 1
            column = np.arange(width)
            ids = np.where(column <= at[:, None], ids[:, :-1], ids[:, 1:])
            if width < 2:
                done[row, :width], count[row] = ids, width
                break
            ranks = np.where(column[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
            for side in (at - 1, at):
                some = np.flatnonzero((side >= 0) & (side < width - 1))
                ranks[some, side[some]] = self.table.ranks(ids[some, side[some]], ids[some, side[some] + 1])
        return count, done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        while len(ids) > 1:
            ranks = self.table.ranks(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NO_PAIR:
                break
            at = np.flatnonzero(ranks == least)
            new_run = np.concatenate([[True], np.diff(at) > 1])
            since = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[since % 2 == 0]  # of overlapping places, every other one from the left
            ids = ids.copy()
            ids[at] = least
            ids = np.delete(ids, at + 1)
        return ids

    def encode_pieces(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per piece and all their ids in order, for the byte ranges of `data`."""
        count = np.zeros(len(start), np.int64)
        out: list[tuple[np.ndarray, np.ndarray]] = []
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            if n > LONG_PIECE:
                for r in rows:
                    ids = self._merge_long(self.byte_ids[data[start[r] : start[r] + n]])
                    count[r] = len(ids)
                    out.append((np.array([r]), ids))
                continue
            count[rows], matrix = self._merge_rows(self.byte_ids[data[start[rows][:, None] + np.arange(n)]])
            out.append((rows, matrix[np.arange(n) < count[rows][:, None]]))
        begin = np.cumsum(count) - count
        flat = np.zeros(int(count.sum()), np.int32)
        for rows, ids in out:
            places = np.repeat(begin[rows], count[rows])
            own = np.cumsum(count[rows]) - count[rows]
            flat[places + np.arange(len(ids)) - np.repeat(own, count[rows])] = ids
        return count, flat

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; a null text has none."""
        offsets, parts = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for _, run in text_runs(texts, RUN_BYTES):
            start, first = split_pieces(run)
            end = np.append(start[1:], len(run.data))
            count, ids = self.store.values(run.keys(start, end), lambda i, r=run, s=start, e=end: self.encode_pieces(
                r.data, s[i], e[i] - s[i]))
            offsets.append(offsets[-1][-1] + np.concatenate([[0], np.cumsum(count)])[first[1:]])
            parts.append(ids)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), pa.array(np.concatenate(parts)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each list of ids; a null list has none. An id that is not in the vocabulary raises an error."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        if len(flat) and (flat.min() < 0 or flat.max() >= len(self.token_length) or (self.token_length[flat] == 0).any()):
            raise ValueError("an id is not in the vocabulary")
        length = self.token_length[flat]
        data = gather(self.token_bytes, self.token_begin[flat], length)
        ends = np.concatenate([[0], np.cumsum(length)])
        bounds = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(
            np.ascontiguousarray(data))]).cast(pa.binary())


def byte_pair_codec(spark: SparkSession, ranks_path: str):
    """Column functions (encode: text -> array<int>, decode: array<int> -> binary) for a rank file.

    The file is read once on the driver and sent to the executors; vocabularies are a few MB at most.
    """
    with open(ranks_path, "rb") as file:
        shared = spark.sparkContext.broadcast(BytePairEncoder.from_text(file.read()))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        np.seterr(over="ignore")
        return in_slices(shared.value.encode, texts)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return in_slices(shared.value.decode, ids)

    return encode, decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one blank."""
    return F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256)
