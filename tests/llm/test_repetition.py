"""Periodic runs against a brute-force search; all texts are made up for the tests."""

import random
import time

import numpy as np

from tidewatch.llm.repetition import find_repetitions, repetitions


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All (start, length, period) by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng: random.Random) -> list[str]:
    """Random words of a small vocabulary, with stretches that repeat a few times."""
    words = []
    for _ in range(rng.randint(0, 6)):
        part = rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 25))
        words += (part * rng.randint(1, 9))[: rng.randint(1, 120)]
    return words


def test_runs_match_brute_force():
    np.seterr(over="ignore")
    rng = random.Random(3)
    for _ in range(1500):
        words = random_words(rng)
        keys = np.array([hash((w, 1)) & (1 << 64) - 1 for w in words], np.uint64)
        assert [tuple(r) for r in repetitions(keys).tolist()] == plain_runs(words), words


def test_column_function(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng)) for _ in range(200)]
    texts += ["", None, " \n ", "one", "a " * 5, "a\t" * 6, "é  漢字\n" * 8, texts[0], texts[0]]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in rows.select("text", find_repetitions("text").alias("f")).collect():
        words = (r.text or "").split()
        assert r.f.n_words == len(words)
        assert [tuple(x) for x in r.f.runs] == plain_runs(words)
        assert r.f.collapsed == collapsed(words)
    assert rows.limit(0).select(find_repetitions("text")).count() == 0


def test_long_texts_take_near_linear_time():
    np.seterr(over="ignore")
    rng = np.random.default_rng(1)
    passage = rng.integers(1, 1 << 62, 50_000).astype(np.uint64)
    began = time.time()
    assert repetitions(np.tile(passage, 5)).tolist() == [[0, 250_000, 50_000]]
    assert repetitions(np.ones(300_000, np.uint64)).tolist() == [[0, 300_000, 1]]
    assert time.time() - began < 30
