"""Quality rules: per-document word and line counts, and lines that recur across the documents of a host.

A line that many different documents of one host carry is part of the site,
not of the text. Such lines are taken out, and a document of which little is
left is rejected. Copies of one text are no evidence that its lines belong to
the site, so a group of near copies, confirmed on their full sets of word
shingles, counts as one document. Only texts with a line that more than the
allowed number of different texts of their host carry are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.near_duplicates import likely_among, near_duplicate_groups
from tidewatch.llm.words import NOT_SPACE, TextRun, byte_set, mix, sequence_keys, text_runs, windows
from tidewatch.sources.storage import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A line is the host's own if more than this many different documents of the host have it.
MAX_DOCUMENTS_PER_LINE = 10
# A document is depleted if less than this share of its words is left.
MIN_PERCENT_LEFT = 20

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FIELDS = ", ".join(f"{c} long" for c in _COUNTS) + ", lines array<struct<key long, words long>>"


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of flags within each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[bounds])


def text_counts(run: TextRun) -> tuple[dict[str, np.ndarray], np.ndarray, list[np.ndarray]]:
    """Counts of each text, its first line with words, and of those lines the keys and word counts."""
    start, end, first = run.spans(NOT_SPACE)
    text_of_word = np.repeat(np.arange(len(run), dtype=np.uint64), np.diff(first))
    chars = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    word_chars = np.concatenate([[0], np.cumsum(chars[end] - chars[start])])

    # windows of words seen twice or more in their text
    keys, at = windows(run.keys(start, end), first, REPEAT_WINDOW)
    keys = mix(keys + text_of_word[at])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = at[np.union1d(order[1:][same], order[:-1][same])]
    cover = np.zeros(len(start) + 1, np.int64)
    cover[again] += 1
    cover[again + REPEAT_WINDOW] -= 1  # starts are distinct, so no index repeats

    line_start, line_end, first_line = run.spans(~byte_set(b"\n"))
    word_from, word_to = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    full = word_to > word_from
    full_before = np.concatenate([[0], np.cumsum(full)])
    first_line = full_before[first_line]
    line_start, line_end, word_from, word_to = line_start[full], line_end[full], word_from[full], word_to[full]
    text_of_line = np.repeat(np.arange(len(run), dtype=np.uint64), np.diff(first_line))
    _, seen_first = np.unique(mix(run.keys(line_start, line_end) + text_of_line), return_index=True)
    distinct = np.bincount(text_of_line[seen_first].astype(np.int64), minlength=len(run))

    lower = run.keys(start, end, lower=True)
    counts = {
        "n_words": np.diff(first), "word_chars": np.diff(word_chars[first]),
        "n_symbols": _per_text(byte_set(SYMBOLS)[run.data], run.bounds),
        "n_dup_lines": np.diff(first_line) - distinct,
        "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, first),
    }
    lines = [sequence_keys(lower, word_from, word_to).view(np.int64), word_to - word_from]
    return counts, first_line, lines


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    np.seterr(over="ignore")
    for batch in batches:
        columns: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in _COUNTS}
        offsets, parts = [np.zeros(1, np.int64)], [[np.zeros(0, np.int64)] * 2]
        for _, run in text_runs(batch["_text"]):
            counts, first_line, lines = text_counts(run)
            for c, values in counts.items():
                columns[c].append(values)
            offsets.append(first_line[1:] + offsets[-1][-1])
            parts.append(lines)
        lines = pa.StructArray.from_arrays([pa.array(np.concatenate(p)) for p in zip(*parts, strict=True)], ["key", "words"])
        yield pa.RecordBatch.from_arrays(
            [batch["_id"], batch["_key"], batch["_host"], batch["_copy"],
             *(pa.array(np.concatenate(columns[c]).astype(np.int64)) for c in _COUNTS),
             pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), lines)],
            ["_id", "_key", "_host", "_copy", *_COUNTS, "lines"])


def _host_lines(lines: DataFrame, texts: DataFrame, max_documents: int) -> DataFrame:
    """The lines (host_line, _row, at, words) that more than `max_documents` documents have, near copies counted as one."""
    often = lines.groupBy("host_line").agg(F.countDistinct("_copy").alias("texts")).where(
        F.col("texts") > max_documents).select("host_line")
    shared = materialize(lines.join(often, "host_line"), "shared-lines")
    groups = near_duplicate_groups(likely_among(texts, shared, "_copy"), "_copy", "_text").select("_copy", "component_id").distinct()
    frequent = shared.select("host_line", "_copy").distinct().join(groups, "_copy").groupBy("host_line").agg(
        F.countDistinct("component_id").alias("documents")).where(F.col("documents") > max_documents).select("host_line")
    return shared.join(frequent, "host_line")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_documents: int = MAX_DOCUMENTS_PER_LINE, min_percent_left: int = MIN_PERCENT_LEFT) -> DataFrame:
    """Word and line counts, the lines to take out and the verdict, one row per document.

    Columns: `id_col`, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, host_lines (numbers, from 0, of the lines that belong to the
    host, among the document's lines with words), words_left, base_failed and
    kept. Lines are compared by their words with A-Z in lower case. A null text
    counts as empty and fails; documents with a null host form one host.
    Repeated rows are judged one by one and alike.
    """
    rows = docs.select(F.col(id_col).alias("_id"), _text_key(docs, id_col, text_col, host_col).alias("_key"),
                       F.col(host_col).cast("string").alias("_host"), F.xxhash64(text_col).alias("_copy"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    found = materialize(rows.mapInArrow(_describe, f"_id {id_type}, _key long, _host string, _copy long, {_FIELDS}").withColumn(
        "_row", F.monotonically_increasing_id()), "document-lines")

    lines = found.select("_row", "_host", "_copy", F.posexplode("lines").alias("at", "line")).select(
        "_row", "_copy", "at", F.col("line.words").alias("words"), F.xxhash64("_host", "line.key").alias("host_line"))
    removed = _host_lines(lines, rows.select("_copy", "_text"), max_documents).groupBy("_row").agg(
        F.sort_array(F.collect_list("at")).alias("host_lines"), F.sum("words").alias("_removed"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    words_left = F.col("n_words") - F.coalesce("_removed", F.lit(0))
    return found.drop("lines", "_copy").join(removed, "_row", "left").select(
        F.col("_id").alias(id_col), F.col("_key").alias("text_key"), *_COUNTS,
        F.coalesce("host_lines", F.array().cast("array<int>")).alias("host_lines"), words_left.alias("words_left"),
        base_failed.alias("base_failed"),
        (~base_failed & (100 * words_left >= min_percent_left * F.col("n_words"))).alias("kept"))


def _text_key(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> Column:
    return F.xxhash64(docs[id_col], docs[text_col], docs[host_col])


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **limits: int) -> DataFrame:
    """The documents that pass, with their own columns, their texts without the lines that belong to the host."""
    verdicts = judge_documents(docs, id_col, text_col, host_col, **limits).where("kept").select(
        F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), "host_lines").dropDuplicates(["_id", "_key"])
    keyed = docs.withColumn("_key", _text_key(docs, id_col, text_col, host_col))
    joined = keyed.join(verdicts, keyed[id_col].eqNullSafe(verdicts["_id"]) & (keyed["_key"] == verdicts["_key"]))
    # the white space here is that of the word rule; lines without words keep their place but have no number
    all_lines = F.split(F.col(text_col), "\n")
    numbered = F.aggregate(
        all_lines,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda done, line: F.struct(
            (done["at"] + F.when(line.rlike(r"[^\x20\x09-\x0D]"), 1).otherwise(0)).alias("at"),
            F.when(line.rlike(r"[^\x20\x09-\x0D]") & F.array_contains("host_lines", done["at"]), done["out"])
            .otherwise(F.concat(done["out"], F.array(line))).alias("out")),
        lambda done: F.array_join(done["out"], "\n"))
    text = F.when(F.size("host_lines") == 0, F.col(text_col)).otherwise(numbered)
    return joined.select(*(text.alias(c) if c == text_col else keyed[c] for c in docs.columns))
