"""Licence notices in documents, found with a generalised suffix automaton.

The automaton knows every run of words of every notice. Streaming a text
through it gives, at each word, the longest such run that ends there (the
matching statistics). Long runs of one notice that follow each other in the
text and in the notice are chained into a span, and the share of the notice
that a chain covers decides.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.licence_texts import NOTICES
from tidewatch.llm.words import TextRun, byte_set, text_runs, windows

# Words are runs of digits, letters and bytes of characters beyond ASCII.
WORD_BYTES = byte_set(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
# Short phrases that are reported wherever their words stand next to each other.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
MIN_RUN = 3
MAX_GAP = 8
MIN_SHARE = 0.75

RESULT = ("struct<n_words: long, n_phrases: long, first_phrase: long, last_phrase: long, phrase_labels: array<string>, "
          "spans: array<struct<label: string, first_word: long, last_word: long, share: double>>>")


def word_keys(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = run.spans(WORD_BYTES)
    return run.keys(start, end, lower=True), first


class NoticeAutomaton:
    """Suffix automaton over the words of several notices."""

    def __init__(self, notices: list[np.ndarray]):
        self.sizes = [len(n) for n in notices]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, own_end = [-1], [0], [[]]
        for number, words in enumerate(notices):
            last = 0
            for at, word in enumerate(words.tolist()):
                last = self._extend(last, word, own_end)
                own_end[last].append((number, at))
        # places where the runs of a state end: its own and those of the states that link to it
        self.ends = [set(e) for e in own_end]
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _extend(self, last: int, word: int, own_end: list[list]) -> int:
        """Standard online construction; `last` is the state of the notice read so far."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known, own_end)
        new = self._state(self.length[last] + 1, {}, own_end)
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state == -1:
            self.link[new] = 0
        else:
            target = self.next[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target, own_end)
        return new

    def _state(self, length: int, following: dict[int, int], own_end: list[list]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        own_end.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int, own_end: list[list]) -> int:
        copy = self._state(self.length[state] + 1, dict(self.next[target]), own_end)
        self.link[copy], self.link[target] = self.link[target], copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def long_runs(self, words: list[int]) -> list[tuple[int, int, int]]:
        """Longest matching runs of MIN_RUN words or more: (last word, length, state)."""
        found, state, length = [], 0, 0
        for at, word in enumerate(words):
            before = (at - 1, length, state)
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length <= before[1] and before[1] >= MIN_RUN:
                found.append(before)
        if length >= MIN_RUN:
            found.append((len(words) - 1, length, state))
        return found

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chain runs by notice: (notice, first word, last word, share of the notice's words)."""
        by_notice = defaultdict(list)
        for end, length, state in runs:
            for notice, at in self.ends[state]:
                by_notice[notice].append((end - length + 1, end, at - length + 1, at))
        out = []
        for notice, parts in by_notice.items():
            chains: list[list[int]] = []  # first word, last word, last word in the notice, words covered
            for first, last, at_first, at_last in sorted(parts):
                best = max((c for c in chains if c[1] < last and c[2] < at_last and first - c[1] <= MAX_GAP
                            and at_first - c[2] <= MAX_GAP), key=lambda c: c[3], default=None)
                if best is None:
                    chains.append([first, last, at_last, at_last - at_first + 1])
                else:
                    new = min(last - max(first - 1, best[1]), at_last - max(at_first - 1, best[2]))
                    best[1:] = [last, at_last, best[3] + new]
            out += [(notice, c[0], c[1], c[3] / self.sizes[notice]) for c in chains if c[3] >= MIN_SHARE * self.sizes[notice]]
        return sorted(out, key=lambda s: (s[1], s[2], s[0]))


class LicenceScanner:
    def __init__(self, notices: list[tuple[str, str]], phrases: tuple[tuple[str, str], ...]):
        self.labels = [label for label, _ in notices]
        _, run = next(text_runs(pa.array([text for _, text in notices] + [phrase for phrase, _ in phrases])))
        keys, first = word_keys(run)
        texts = [keys[first[i] : first[i + 1]] for i in range(len(run))]
        self.automaton = NoticeAutomaton(texts[: len(notices)])
        self.pairs = np.unique(windows(keys[: first[len(notices)]], first[: len(notices) + 1], 2)[0])
        self.pair_bits = np.zeros(1 << 16, bool)
        self.pair_bits[(self.pairs >> np.uint64(48)).astype(np.int64)] = True
        self.phrases = [(words, label) for words, (_, label) in zip(texts[len(notices) :], phrases, strict=True)]

    def _stretches(self, keys: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """By text, the stretches whose neighbouring words all stand next to each other in some notice.

        No longer match leaves such a stretch, so the automaton only has to read these.
        """
        pairs, at = windows(keys, first, 2)
        maybe = np.flatnonzero(self.pair_bits[(pairs >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.pairs, pairs[maybe]), len(self.pairs) - 1)
        at = at[maybe[self.pairs[place] == pairs[maybe]]]
        out = defaultdict(list)
        if len(at):
            text = np.searchsorted(first, at, "right") - 1
            opens = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(text) > 0)))
            for a, b in zip(opens, np.append(opens[1:], len(at)), strict=True):
                if b - a + 1 >= MIN_RUN:
                    out[int(text[a])].append((int(at[a]), int(at[b - 1]) + 2))
        return out

    def scan(self, texts: pa.Array) -> list[dict]:
        out = []
        for _, run in text_runs(texts):
            keys, first = word_keys(run)
            places = []
            for words, label in self.phrases:
                at = np.flatnonzero(keys[: max(0, len(keys) - len(words) + 1)] == words[0])
                for i, word in enumerate(words[1:], 1):
                    at = at[keys[at + i] == word]
                text = np.searchsorted(first, at, "right") - 1
                inside = at + len(words) <= first[text + 1]
                places += [(int(t), int(a), label) for t, a in zip(text[inside], at[inside], strict=True)]
            phrases = defaultdict(list)
            for text, at, label in places:
                phrases[text].append((at - int(first[text]), label))
            stretches = self._stretches(keys, first)
            for i in range(len(run)):
                runs = [(end + a - int(first[i]), length, state) for a, b in stretches.get(i, ())
                        for end, length, state in self.automaton.long_runs(keys[a:b].tolist())]
                found = phrases.get(i, [])
                out.append({
                    "n_words": int(first[i + 1] - first[i]), "n_phrases": len(found),
                    "first_phrase": min((a for a, _ in found), default=None),
                    "last_phrase": max((a for a, _ in found), default=None),
                    "phrase_labels": sorted({label for _, label in found}),
                    "spans": [{"label": self.labels[n], "first_word": a, "last_word": b, "share": share}
                              for n, a, b, share in self.automaton.spans(runs)],
                })
        return out


def licence_scanner(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES,
                    phrases: tuple[tuple[str, str], ...] = PHRASES):
    """Column function (text -> RESULT) that finds phrases and notices in whole texts; words count from 0.

    A null text counts as empty. A notice is found if chained runs cover MIN_SHARE of its words.
    """
    shared = spark.sparkContext.broadcast((notices, phrases))
    scanner: list[LicenceScanner] = []

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        np.seterr(over="ignore")
        if not scanner:
            scanner.append(LicenceScanner(*shared.value))
        return pa.array(scanner[0].scan(texts), ARROW_RESULT)

    return scan


ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_phrase", pa.int64()), ("last_phrase", pa.int64()),
    ("phrase_labels", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                  ("share", pa.float64())])))])


def joined_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
