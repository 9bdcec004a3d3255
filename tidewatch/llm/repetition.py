"""Periodic runs of words: stretches in which a phrase follows itself at least four times.

A run of period q holds, near its start, a whole aligned block of `width` words
that recurs q words later, where `width` is the power of two with
width <= q < 2 * width. So at each such width every block is compared with the
words that follow it, at all of these distances at once: the sum of squared
differences is a convolution, and an exact number-theoretic transform gives it.
A sum of zero is an occurrence. Its distance seeds a run, which is then
extended word by word as far as it goes.

Two lossless shortcuts keep most text out of the transforms: a block can only
recur if each of its words does within 2 * width words, and a block deep inside
a run of a shorter period can show nothing but that run again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidewatch.llm.words import NOT_SPACE, TextRun, mix, sequence_keys, text_runs

MIN_WORDS = 6
MIN_REPEATS = 4
# A prime of 31 bits, 15 * 2**27 + 1, and a primitive root of it: transforms of up to 2**27 values exist.
PRIME = 2_013_265_921
ROOT = 31
# Values that one transform, or one comparison, holds at a time (more only for a single longer block).
CELLS = 1 << 18

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half, as a column."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers[:, None]


def _transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column, in place; the results come in bit-reversed order."""
    half = len(columns) // 2
    while half:
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        apart = (low + PRIME - high) * _roots(half, False) % PRIME
        pairs[:, 0] = (low + high) % PRIME
        pairs[:, 1] = apart
        half //= 2
    return columns


def _inverse(columns: np.ndarray) -> np.ndarray:
    """Undo `_transform`, in place."""
    half = 1
    while half < len(columns):
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        low, high = pairs[:, 0], pairs[:, 1] * _roots(half, True) % PRIME
        apart = (low + PRIME - high) % PRIME
        pairs[:, 0] = (low + high) % PRIME
        pairs[:, 1] = apart
        half *= 2
    columns *= np.uint64(pow(len(columns), -1, PRIME))
    columns %= PRIME
    return columns


def _recurrences(codes: np.ndarray, squares: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of `width` codes starting at `at` and the distances in [width, 2 * width) at which they occur again.

    `codes` and `squares`, the running sum of their squares, go on for 3 * width
    places after the last word. Codes are residues, so a few pairs may be false.
    """
    blocks, distances = [], []
    step = max(1, CELLS // (2 * width))
    places = np.arange(2 * width)[:, None]
    for i in range(0, len(at), step):
        some = at[i : i + step]
        block = np.zeros((2 * width, len(some)), np.uint64)
        block[:width] = codes[some + places[:width][::-1]]
        products = _inverse(_transform(block) * _transform(codes[some + width + places]) % PRIME)[width - 1 : 2 * width - 1]
        later = some + width + places[:width]
        total = squares[some + width] - squares[some] + squares[later + width] - squares[later]
        distance, column = np.nonzero((total + 2 * (PRIME - products)) % PRIME == 0)
        blocks.append(some[column])
        distances.append(distance + width)
    return np.concatenate(blocks), np.concatenate(distances)


def _agreeing(keys: np.ndarray, at: np.ndarray, distance: np.ndarray, width: int, step: int) -> np.ndarray:
    """How many of the words at, at + step, ... (at most `width`) equal those `distance` later, up to the first that doesn't."""
    count = np.zeros(len(at), np.int64)
    rows = max(1, CELLS // width)
    for i in range(0, len(at), rows):
        place = at[i : i + rows, None] + step * np.arange(width)
        twin = place + distance[i : i + rows, None]
        equal = (place >= 0) & (twin < len(keys))
        equal &= keys[np.where(equal, place, 0)] == keys[np.where(equal, twin, 0)]
        count[i : i + rows] = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
    return count


def repetitions(keys: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all longest runs in a sequence of word keys, by start and then period.

    A run repeats its smallest period at least MIN_REPEATS times and has at
    least MIN_WORDS words. `longest` bounds the length of a run, if that is known.
    """
    n, longest = len(keys), len(keys) if longest is None else longest
    runs = np.zeros((0, 3), np.int64)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    next_equal = np.full(n, n)
    next_equal[order[:-1][same]] = np.diff(order)[same]
    codes = keys % np.uint64(PRIME)
    width = 1
    while MIN_REPEATS * width <= longest:
        at = np.arange(0, n - width + 1, width)
        at = at[next_equal[: len(at) * width].reshape(-1, width).max(axis=1) < 2 * width]
        by_start = runs[np.argsort(runs[:, 0], kind="stable")]
        reach = np.append(0, np.maximum.accumulate(by_start[:, 0] + by_start[:, 1]))
        at = at[reach[np.searchsorted(by_start[:, 0], at, "right")] < at + 3 * width]
        if len(at):
            padded = np.concatenate([codes, np.zeros(3 * width, np.uint64)])
            squares = np.concatenate([[np.uint64(0)], np.cumsum(padded * padded % PRIME)])
            block, distance = _recurrences(padded, squares, at, width)
            end = block + distance + width
            new = (end <= n) & (reach[np.searchsorted(by_start[:, 0], block, "right")] < end)
            block, distance = block[new], distance[new]
            twin = block + distance
            whole = sequence_keys(keys, block, block + width) == sequence_keys(keys, twin, twin + width)
            runs = np.concatenate([runs, _extended(keys, block[whole], distance[whole], width)])
        width *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)  # the same words at a multiple of their period
    runs = runs[np.append(True, ~again)[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(keys: np.ndarray, block: np.ndarray, distance: np.ndarray, width: int) -> np.ndarray:
    """Runs (start, length, period) around blocks that occur again at the given distances."""
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    joined = (np.diff(block) == width) & (np.diff(distance) == 0)
    first, last = np.append(True, ~joined)[: len(block)], np.append(~joined, True)[: len(block)]
    start, end, distance = block[first], block[last] + width, distance[first]
    enough = end - start + 2 * (width - 1) >= (MIN_REPEATS - 1) * distance
    start, end, distance = start[enough], end[enough], distance[enough]
    left = _agreeing(keys, start - 1, distance, width, -1)
    right = _agreeing(keys, end, distance, width, 1)
    length = end + right + distance - start + left
    # a whole further block agrees only if it was left out, as part of a run that is known
    new = (left < width) & (right < width) & (length >= np.maximum(MIN_WORDS, MIN_REPEATS * distance))
    return np.stack([start - left, length, distance], axis=1)[new]


def _joined(run: TextRun, start: np.ndarray, end: np.ndarray, first: np.ndarray, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one space."""
    of_text = np.concatenate([[0], np.cumsum(kept)])[first]
    start, end = start[kept], end[kept]
    size = end - start + 1
    after = np.cumsum(size)
    source = np.arange(after[-1] if len(after) else 0) + np.repeat(start - after + size, size)
    data = np.append(run.data, np.uint8(32))[source]
    data[after - 1] = 32
    data, after = data.tobytes(), np.concatenate([[0], after])[of_text].tolist()
    return [data[a : max(a, b - 1)].decode() for a, b in zip(after[:-1], after[1:], strict=True)]


@F.arrow_udf(RESULT)
def find_repetitions(texts: pa.Array) -> pa.Array:
    """Column function (text -> RESULT): the periodic runs of a whole text and the text with one period left of each.

    Words are spans without white space and count from 0. `collapsed` is the
    text's words joined by one space, without those that some run contains after
    its first period. A null or empty text has no words, no runs and collapses to
    an empty text. Overlapping runs of different periods are all listed.
    """
    np.seterr(over="ignore")
    n_words, offsets, found, collapsed = [], [0], [np.zeros((0, 3), np.int64)], []
    for _, run in text_runs(texts):
        start, end, first = run.spans(NOT_SPACE)
        lengths = np.diff(first)
        text = np.repeat(np.arange(len(run), dtype=np.uint64), lengths)
        runs = repetitions(mix(run.keys(start, end) + text), int(lengths.max(initial=0)))
        cover = np.zeros(len(start) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        collapsed += _joined(run, start, end, first, np.cumsum(cover[:-1]) == 0)
        n_words.append(lengths)
        offsets += (np.searchsorted(runs[:, 0], first[1:]) + offsets[-1]).tolist()
        runs[:, 0] -= first[np.searchsorted(first, runs[:, 0], "right") - 1]
        found.append(runs)
    rows = np.concatenate(found)
    return pa.StructArray.from_arrays([
        pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]), pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])),
        pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])


def repetition_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's longest run and digests of all its runs and of its collapsed text, one row per input row.

    Of runs of equal length the first one counts, then that of the smaller
    period; without a run its four columns are null. The digest of the runs is
    that of lines `start,length,period`.
    """
    found = docs.select(F.col(id_col), find_repetitions(text_col).alias("_found")).select(id_col, "_found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length DIV -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
