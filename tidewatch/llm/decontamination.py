"""Benchmark items in training documents: n-gram seeds, then Smith-Waterman alignment.

The items are a query set that is small beside the corpus. They are searched in
blocks of bounded size, each sent to all executors, so documents never move:

1. the corpus is read once to count the pairs of neighbouring words of the items,
   and each item's rarest pairs become its seeds. Every word that a copy adds,
   replaces or leaves out costs a point and splits at most one pair, so a copy
   that reaches the limit keeps a known number of pairs. The seeds are as many as
   it takes for one of them to be among these;
2. a passage around seeds is set aside if too few of its words are the item's to
   reach the limit, which no alignment could change;
3. the item is aligned with each passage left, which also finds copies with
   replaced, inserted or missing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewatch.llm.licence_scan import word_keys
from tidewatch.llm.words import mix, text_runs, windows

SEED_WORDS = 2
# Share of an item's words that must match, less one for each word replaced, added or left out.
MIN_SCORE = 0.4
# It takes so many points at least, as any text may share two words with a short item.
MIN_POINTS = 3
# Items are searched in blocks of at most this many characters.
BLOCK_CHARS = 16_000_000
ALIGN_CELLS = 2_000_000
# Places where an item may begin are looked at in parts of about this many.
PLACES = 1_000_000


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray  # distinct n-gram keys, sorted
    first: np.ndarray  # first place of each seed in `item` and `at`, one entry more
    item: np.ndarray
    at: np.ndarray
    own: np.ndarray  # keys of each item's words, sorted


def _needed(size: np.ndarray, min_score: float) -> np.ndarray:
    """Points that a copy of an item of `size` words must reach."""
    return np.maximum(np.ceil(min_score * size - 1e-9).astype(np.int64), MIN_POINTS)


def _own_words(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Keys that tell in which item a word stands."""
    return mix(words + mix(item.astype(np.uint64) + np.uint64(1)))


def _items(ids: list, texts: list[str]) -> Items:
    """All n-grams of a block of items with their places."""
    words, keys, item, at = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, run in text_runs(pa.array(texts, pa.string())):
        key, first = word_keys(run)
        for i in range(len(run)):
            own = key[first[i] : first[i + 1]]
            if len(own) < MIN_POINTS:
                own = own[:0]
            grams, place = windows(own, np.array([0, len(own)]), SEED_WORDS)
            keys.append(grams)
            item.append(np.full(len(grams), len(words)))
            at.append(place)
            words.append(own)
    flat, item, at = np.concatenate(keys), np.concatenate(item), np.concatenate(at)
    order = np.argsort(flat, kind="stable")
    seeds, first = np.unique(flat[order], return_index=True)
    own = np.unique(_own_words(np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])))
    return Items(ids, words, seeds, np.append(first, len(flat)), item[order], at[order], own)


def _count_seeds(spark: SparkSession, rows: DataFrame, items: Items) -> np.ndarray:
    """How often each n-gram of the items occurs in the corpus."""
    shared = spark.sparkContext.broadcast(items.seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        index, n = SeedIndex(shared.value), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for _, run in text_runs(batch["_text"]):
                _, seed = index.find(windows(*word_keys(run), SEED_WORDS)[0])
                n += np.bincount(seed, minlength=len(n))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["seed", "n"])

    n = np.zeros(len(items.seeds), np.int64)
    for r in rows.select("_text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect():
        n[r["seed"]] = r["n"]
    return n


def rarest_seeds(items: Items, counts: np.ndarray, min_score: float) -> Items:
    """The items with so many of their rarest n-grams that every copy of at least `min_score` keeps one of them."""
    seed = np.repeat(np.arange(len(items.seeds)), np.diff(items.first))
    order = np.lexsort((items.at, counts[seed], items.item))
    size = np.array([len(w) for w in items.words])
    start = np.searchsorted(items.item[order], np.arange(len(size)))
    rank = np.arange(len(order)) - start[items.item[order]]
    # a copy of s points has at least s - 1 of its item's size - 1 pairs
    seeds = size - 1 - (_needed(size, min_score) - 1) + 1
    kept = np.sort(order[rank < seeds[items.item[order]]])
    used, first = np.unique(seed[kept], return_index=True)
    return items._replace(seeds=items.seeds[used], first=np.append(first, len(kept)), item=items.item[kept], at=items.at[kept])


class SeedIndex:
    """Finds seeds among many n-grams; most are turned away by one look at a bit table."""

    def __init__(self, seeds: np.ndarray):
        self.seeds, self.bits = seeds, np.zeros(1 << 20, bool)
        self.bits[(seeds >> np.uint64(44)).astype(np.int64)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(numbers of the n-grams that are seeds, which seed each one is)."""
        maybe = np.flatnonzero(self.bits[(grams >> np.uint64(44)).astype(np.int64)])
        if not len(maybe) or not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.seeds, grams[maybe]), len(self.seeds) - 1)
        hit = self.seeds[place] == grams[maybe]
        return maybe[hit], place[hit]


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score and last passage word.

    Both are matrices of word keys padded with values that match nothing. A
    match counts 1; a replaced, added or missing word counts -1.
    """
    rows, width = passages.shape
    column = np.arange(width, dtype=np.int32)
    before = np.zeros((rows, width + 1), np.int32)
    best, last = np.zeros(rows, np.int32), np.zeros(rows, np.int64)
    for word in items.T:
        step = np.where(passages == word[:, None], 1, -1).astype(np.int32)
        score = np.maximum(np.maximum(before[:, :-1] + step, before[:, 1:] - 1), 0)
        score = np.maximum.accumulate(score + column, axis=1) - column  # words added one after another
        at = score.argmax(axis=1)
        top = score[np.arange(rows), at]
        better = top > best
        best[better], last[better] = top[better], at[better]
        before[:, 1:] = score
    return best, last


def _padded(parts: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(parts), max(map(len, parts))), filler, np.uint64)
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out


def _parts(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Consecutive numbers in parts whose sizes add up to about `limit`."""
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after another."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _passages(items: Items, own: SeedIndex, size: np.ndarray, keys: np.ndarray, first: np.ndarray, at: np.ndarray,
              seed: np.ndarray, min_score: float) -> np.ndarray:
    """Rows of text, item, first word and end of the passages that may hold an item, given the places of seeds."""
    times = np.diff(items.first)[seed]
    place = _ranges(items.first[seed], times)
    word = np.repeat(at, times)
    item, begin = items.item[place], word - items.at[place]  # where the item would begin
    text = np.searchsorted(first, word, "right") - 1
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    opens = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > size[item[1:]] // 2)))
    closes = np.append(opens[1:], len(text)) - 1
    text, item = text[opens], item[opens]
    slack = ((1 - min_score) * size[item]).astype(np.int64) + 1  # more added words leave too low a score
    low = np.maximum(begin[opens] - slack, first[text])
    high = np.minimum(begin[closes] + size[item] + slack, first[text + 1])
    enough = np.zeros(len(item), bool)
    for part in _parts(high - low, PLACES):
        width = (high - low)[part]
        hit, _ = own.find(_own_words(keys[_ranges(low[part], width)], np.repeat(item[part], width)))
        known = np.bincount(np.repeat(np.arange(len(part)), width)[hit], minlength=len(part))
        enough[part] = known >= _needed(size[item[part]], min_score)
    return np.stack([text, item, low, high])[:, enough]


def find_in_run(items: Items, index: SeedIndex, own: SeedIndex, keys: np.ndarray, first: np.ndarray,
                min_score: float) -> list[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, last word) of the best alignment of each item found in each text."""
    grams, at = windows(keys, first, SEED_WORDS)
    hit, seed = index.find(grams)
    if not len(hit):
        return []
    at, size = at[hit], np.array([len(w) for w in items.words])
    starts = np.flatnonzero(np.append(True, np.diff(np.searchsorted(first, at, "right")) != 0))  # first seed of each text
    edge = np.append(starts, len(at))
    text, item, low, high = np.concatenate([
        _passages(items, own, size, keys, first, at[edge[p[0]] : edge[p[-1] + 1]], seed[edge[p[0]] : edge[p[-1] + 1]], min_score)
        for p in _parts(np.add.reduceat(np.diff(items.first)[seed], starts), PLACES)], axis=1)
    best: dict[tuple[int, int], tuple[int, float, int, int]] = {}
    group = np.argsort(high - low, kind="stable")
    done = 0
    while done < len(group):
        width = int((high - low)[group[done]]) + 64
        part = group[done : done + max(1, ALIGN_CELLS // width)]
        part = part[(high - low)[part] <= width]
        done += len(part)
        wanted = [items.words[i] for i in item[part]]
        passages = [keys[a:b] for a, b in zip(low[part], high[part], strict=True)]
        score, last = align(_padded(wanted, 1), _padded(passages, 2))
        for n in np.flatnonzero(score >= _needed(size[item[part]], min_score)):
            head = passages[n][: last[n] + 1]
            _, back = align(wanted[n][None, ::-1], head[None, ::-1])
            key = int(text[part[n]]), int(item[part[n]])
            start = int(low[part[n]] - first[key[0]])
            found = (float(score[n] / size[key[1]]), start + len(head) - 1 - int(back[0]), start + int(last[n]))
            best[key] = max(best.get(key, (-1.0, 0, 0)), found, key=lambda f: (f[0], -f[1]))
    return [(*key, *found) for key, found in sorted(best.items())]


def _blocks(items: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        if size and size + len(text) > BLOCK_CHARS:
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if texts:
        yield _items(ids, texts)


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text",
                         min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that hold a copy of a benchmark item, exact or edited, one row per document row and item.

    Columns: `id_col`, `item_id_col`, score (0 to 1), first_word and last_word
    (of the copy, from 0). Words are letters and digits, A-Z in lower case.
    Null texts hold nothing, and items of fewer than three words are not
    searched for, as any text may hold them. Rows with null IDs take part.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    types = rows.schema["_id"].dataType, items.schema[item_id_col].dataType
    schema = f"_id {types[0].simpleString()}, _item {types[1].simpleString()}, score double, first_word long, last_word long"
    wanted = items.select(item_id_col, item_text_col).where(F.col(item_text_col).isNotNull()).distinct()
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(wanted):
        block = rarest_seeds(block, _count_seeds(docs.sparkSession, rows, block), min_score)
        found = found.unionByName(rows.mapInArrow(_search(rows.sparkSession, block, to_arrow_type(types[1]), min_score), schema))
    return found.withColumnsRenamed({"_id": id_col, "_item": item_id_col})


def _search(spark: SparkSession, block: Items, item_type: pa.DataType, min_score: float):
    shared = spark.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        items = shared.value
        index, own = SeedIndex(items.seeds), SeedIndex(items.own)
        for batch in batches:
            found = []
            for at, run in text_runs(batch["_text"]):
                found += [(at + t, *rest) for t, *rest in find_in_run(items, index, own, *word_keys(run), min_score)]
            text, item, score, first, last = zip(*found, strict=True) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(text, pa.int64())), pa.array([items.ids[i] for i in item], item_type),
                 pa.array(score, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                ["_id", "_item", "score", "first_word", "last_word"])

    return search


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null IDs are kept if their text is clean."""
    found = find_benchmark_items(docs.withColumn("_key", F.xxhash64(id_col, text_col)), items, "_key", text_col)
    return docs.withColumn("_key", F.xxhash64(id_col, text_col)).join(
        found.select("_key").distinct(), "_key", "left_anti").select(*docs.columns)
