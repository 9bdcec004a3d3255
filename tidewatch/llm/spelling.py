"""Spelling variants: words that differ by one letter, found with bidirectional FM-indexes.

One edit leaves one half of a word as it was. So the vocabulary is dealt out by
halves: two words that differ by one letter meet in a group of words that share
a half. Many such groups form one delimited text with an FM-index of its own.
A search there matches one half of a word exactly, from the middle outwards to
the delimiter, then turns round and extends across the other half, where it
allows one letter to be replaced or inserted. All words of an index are searched
for side by side, as arrays of suffix-rank intervals.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.storage import materialize

LETTERS = r"([A-Za-zÀ-ÿ]+)"
MIN_LETTERS = 7
MIN_COUNT = 2
# A word counts as a variant of a near word that is at least so many times as frequent.
MIN_RATIO = 10
# Rows (each word comes in up to four groups) for one index, on average.
WORDS_PER_INDEX = 16_384


class _Ranks:
    """Wavelet matrix of a sequence: symbols below and equal to a given one in any part of it."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(1 << self.bits)
        self.first = np.zeros_like(every)
        self.first = self.count(every, self.first, self.first)[0]

    def count(self, symbol: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often `symbol` comes before `start`, and how many symbols below and equal to it the next `size` are."""
        end, below = start + size, np.zeros(len(start), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            one = (symbol >> bit & 1).astype(bool)
            low, high = zeros[start], zeros[end]
            below += np.where(one, high - low, 0)
            start, end = np.where(one, zeros[-1] + start - low, low), np.where(one, zeros[-1] + end - high, high)
        return start - self.first[symbol], below, end - start


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Start of each rotation of a text, in lexical order, by prefix doubling."""
    rank, step = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == len(text) - 1 or step > len(text):
            return order


class WordIndex:
    """Bidirectional FM-index of distinct words, each between delimiters.

    An interval (left, right, size) stands for one string: its `size` places
    rank from `left` among the sorted rotations of the text and, read backwards,
    from `right` among those of the reversed text.
    """

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        self.length = np.array([len(w) for w in words])
        before = np.cumsum(self.length) - self.length
        _, text = np.unique(np.insert(letters, before, 0), return_inverse=True)
        self.start = before + np.arange(1, len(words) + 1)
        self.text = np.append(text, 0)
        self.order = _sorted_rotations(text)
        self.next = {-1: text[self.order - 1], 1: text[::-1][_sorted_rotations(text[::-1]) - 1]}
        self.ranks = {way: _Ranks(symbols) for way, symbols in self.next.items()}
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def extend(self, way: int, left: np.ndarray, right: np.ndarray, size: np.ndarray, symbol: np.ndarray):
        """Intervals of the strings with `symbol` put before (way -1) or after (way 1) them."""
        own, other = (left, right) if way < 0 else (right, left)
        earlier, below, size = self.ranks[way].count(symbol, own, size)
        own, other = self.below[symbol] + earlier, other + below
        return (own, other, size) if way < 0 else (other, own, size)

    def continuations(self, way: int, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that occur next to each interval's string: numbers of intervals, and letters."""
        own = left if way < 0 else right
        _, one, which = np.unique(own * (len(self.order) + 1) + size, return_index=True, return_inverse=True)
        sizes = size[one]
        place = np.arange(sizes.sum()) + np.repeat(own[one] - np.cumsum(sizes) + sizes, sizes)
        found = np.unique(np.repeat(np.arange(len(one)), sizes) * len(self.below) + self.next[way][place])
        of, letter = found // len(self.below), found % len(self.below)
        of, letter = of[letter > 0], letter[letter > 0]
        first, last = np.searchsorted(of, which), np.searchsorted(of, which, "right")
        many = last - first
        pick = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        return np.repeat(np.arange(len(which)), many), letter[pick]

    def near(self, words: np.ndarray, way: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searched, found) of word numbers: found has one letter more than searched, or another one in one place.

        The difference lies in the right half (way 1) or in the left half (way -1) of the word searched for.
        """
        at, half = self.start[words], self.length[words] // 2
        left_part, right_part = half + 1, self.length[words] - half + 1  # with the delimiters
        exact, open_part = (left_part, right_part) if way > 0 else (right_part, left_part)
        turn = at + half - (way < 0)  # the first letter of the open half
        left, right = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        size = np.full(len(words), len(self.order))
        for t in range(exact.max(initial=0)):
            on = np.flatnonzero(exact > t)
            left[on], right[on], size[on] = self.extend(-way, left[on], right[on], size[on], self.text[turn[on] - way * (t + 1)])

        edited = []
        on = np.arange(len(words))
        for t in range(open_part.max(initial=0)):
            keep = open_part[on] > t
            on, left, right, size = on[keep], left[keep], right[keep], size[keep]
            expected = self.text[turn[on] + way * t]
            state, letter = self.continuations(way, left, right, size)
            moved = self.extend(way, left[state], right[state], size[state], letter)
            replaced = (letter != expected[state]) & (expected[state] > 0)
            edited.append(np.stack([on[state], np.full(len(state), t), *moved]))
            edited.append(np.stack([on[state], np.full(len(state), t + 1), *moved])[:, replaced])
            left, right, size = self.extend(way, left, right, size, expected)

        searched, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        word, t, left, right, size = np.concatenate([np.zeros((5, 0), np.int64), *edited], axis=1)
        while len(word):
            left, right, size = self.extend(way, left, right, size, self.text[turn[word] + way * t])
            t += 1
            done = (t == open_part[word]) & (size > 0)
            searched.append(words[word[done]])
            found.append(np.searchsorted(self.start, self.order[left[done]], "right"))
            on = (size > 0) & ~done
            word, t, left, right, size = word[on], t[on], left[on], right[on], size[on]
        return np.concatenate(searched), np.concatenate(found)


def _near_in_group(rows: pa.Table) -> pa.Table:
    """Near words within one index, in both directions; a pair may come twice."""
    rows = rows.to_pydict()
    counts = dict(zip(rows["word"], rows["n"], strict=True))
    words = sorted(counts)
    number = {w: i for i, w in enumerate(words)}
    index = WordIndex(words)
    pairs = [np.zeros((2, 0), np.int64)]
    for way in (-1, 1):
        own = sorted({number[w] for w, size, side in zip(rows["word"], rows["size"], rows["way"], strict=True)
                      if size == len(w) and side == way})
        pairs.append(np.stack(index.near(np.array(own, np.int64), way)))
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
    a, b = np.concatenate([a, b]).tolist(), np.concatenate([b, a]).tolist()
    return pa.table({"word": pa.array([words[i] for i in a], pa.string()), "near": pa.array([words[i] for i in b], pa.string()),
                     "near_n": pa.array([counts[words[i]] for i in b], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of distinct words that differ by one inserted, deleted or replaced letter.

    `words` has the columns word, each once, and n.
    """
    groups = max(1, math.ceil(4 * words.count() / WORDS_PER_INDEX))
    # size: letters of the shorter word of a pair; way: where the difference is, the other half is shared
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    halves = F.array(F.struct(F.lit(1).alias("way"), F.expr("left(word, size DIV 2)").alias("half")),
                     F.struct(F.lit(-1).alias("way"), F.expr("right(word, size - size DIV 2)").alias("half")))
    dealt = sizes.select("word", "n", "size", F.explode(halves).alias("_h")).select(
        "word", "n", "size", "_h.way", F.pmod(F.xxhash64("size", "_h.way", "_h.half"), F.lit(groups)).alias("group"))
    found = dealt.groupBy("group").applyInArrow(
        lambda rows: _near_in_group(rows), "word string, near string, near_n long")
    return found.distinct()


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per longest run of Latin letters in a text, A-Z in lower case, as column word, beside the other columns."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    others = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*others, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(1))).alias("word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word of at least MIN_LETTERS letters that occurs at least MIN_COUNT times, with the form it is a variant of.

    `words` has one row per occurrence, in column word; null words don't count.
    form is the most frequent near word (of equals the first in code-point
    order), if it is at least MIN_RATIO times as frequent, else null. root is
    where the forms lead in the end, or the word itself. n_near counts the near
    words and form_n is the form's own count.
    """
    counts = materialize(words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= MIN_COUNT), "vocabulary")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    frequent = -F.col("_best.less") >= MIN_RATIO * F.col("n")
    found = materialize(counts.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("_best.less")).alias("form_n")), "variants")

    # each step multiplies the count by MIN_RATIO, which bounds their number; every round doubles those taken
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, MIN_RATIO)
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
