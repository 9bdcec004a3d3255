"""Edited copies of benchmark items against an alignment with every text; all texts are made up for the tests."""

import random

from tidewatch.llm.decontamination import find_benchmark_items

WORDS = [f"w{i}" for i in range(300)] + ["the", "of", "and"] * 60


def best_score(item: list[str], text: list[str]) -> int:
    """Smith-Waterman: 1 for a match, -1 for a word replaced, added or left out."""
    before, best = [0] * (len(text) + 1), 0
    for word in item:
        now = [0]
        for j, other in enumerate(text):
            now.append(max(0, before[j] + (1 if word == other else -1), before[j + 1] - 1, now[j] - 1))
        best, before = max(best, *now), now
    return best


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    out = []
    for word in words:
        edit = rng.choice("rad") if rng.random() < share else ""
        out += {"": [word], "r": ["new"], "a": [word, "more"], "d": []}[edit]
    return out


def test_every_copy_that_reaches_the_limit_is_found(spark):
    rng = random.Random(9)
    items = [rng.choices(WORDS, k=rng.choice([3, 5, 8, 12, 20, 30])) for _ in range(40)]
    texts = [rng.choices(WORDS, k=60) for _ in range(60)]
    for item in items:
        for share in (0, 0.15, 0.3, 0.45):
            text = rng.choices(WORDS, k=30)
            texts.append(text[:12] + edited(rng, item, share) + text[12:])
    # an extra word after every second one; the third and the sixth word of eight replaced
    items += [[f"i{i}" for i in range(30)], [f"k{i}" for i in range(8)]]
    texts.append([w for i in range(0, 30, 2) for w in (f"i{i}", f"i{i + 1}", "extra")])
    texts.append([f"k{i}" if i not in (2, 5) else "other" for i in range(8)])

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, None), (900, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_benchmark_items(docs, bench).collect()}
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            score = best_score(item, text)
            if score >= max(0.4 * len(item), 3):
                expected[i, j] = score / len(item)
    assert found == expected
    assert {(len(texts) - 2, 40), (len(texts) - 1, 41)} <= set(found)


def test_repeated_rows_null_ids_and_long_texts(spark):
    item = "one two three four five six"
    rows = [(1, item), (1, item), (None, f"x {item}"), (2, "pad " * 50_000 + item), (3, "clean words only")]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                 spark.createDataFrame([(7, item), (7, item), (8, None), (9, "one two")], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.item_id, r.first_word) for r in found.collect()) == [(0, 7, 1), (1, 7, 0), (1, 7, 0), (2, 7, 50_000)]
