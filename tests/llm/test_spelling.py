"""Near words against a comparison of all pairs; all words are made up for the tests."""

import random
from collections import Counter

import numpy as np

from tidewatch.llm.spelling import WordIndex, letter_runs, spelling_variants

LETTERS = "abcdeé"


def one_edit(word: str, letters: str = LETTERS) -> set[str]:
    """Every word that one inserted, deleted or replaced letter gives."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def vocabulary(rng: random.Random, n: int) -> list[str]:
    words = {"".join(rng.choices(LETTERS, k=rng.randint(1, 12))) for _ in range(n)}
    return sorted(words | {rng.choice(sorted(one_edit(w))) for w in words} - {""})


def test_index_finds_longer_and_changed_words():
    for seed in range(30):
        words = vocabulary(random.Random(seed), 1 + 5 * seed)
        index = WordIndex(words)
        found = set()
        for way in (-1, 1):
            searched, near = index.near(np.arange(len(words)), way)
            found |= set(zip(searched.tolist(), near.tolist(), strict=True))
        number = {w: i for i, w in enumerate(words)}
        assert found == {(i, number[v]) for i, w in enumerate(words) for v in one_edit(w) if v in number and len(v) >= len(w)}


def expected(counts: Counter) -> dict:
    """(form, root, n, n_near, form_n) of each word that counts."""
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows = {}
    for word, n in counts.items():
        near = [v for v in one_edit(word, LETTERS + "É") if v in counts]  # only A to Z are lower-cased
        form = min(near, key=lambda v: (-counts[v], v), default=None)
        if form and counts[form] < 10 * n:
            form = None
        rows[word] = (form, n, len(near), counts.get(form))
    out = {}
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out[word] = (form, root, *rest)
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(6)
    words = vocabulary(rng, 500)
    chain = ["abcdeab", "abcdeabc", "abcdeabcd", "abcdeabcde"]  # each ten times as frequent as the one before
    texts = [f"{' '.join(rng.choices(words, k=60))}, {rng.choice(words).upper()}!" for _ in range(100)]
    texts += [" ".join(w for i, w in enumerate(chain) for _ in range(2 * 10**i)), None, "", "1 2", "É" * 9 + " É" * 9, "x" * 5000, "x" * 5000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text or "").split():
            counts[word.translate({c: c + 32 for c in range(65, 91)})] += 1
    found = {r.word: tuple(r)[1:] for r in spelling_variants(letter_runs(docs)).collect()}
    assert found == expected(counts)
    assert found["abcdeab"][1] == "abcdeabcde"
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0
