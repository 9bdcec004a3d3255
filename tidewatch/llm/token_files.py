"""Token files: tokenized documents in ID order, packed with Simple-8b.

Files are Parquet with one row per document: its ID, the writing task (part),
start_in_part (ids before it there), n_tokens, words (the packed ids) and
block_words (the word at which each block of 1,024 ids starts), so a reader can
decode any part of a document alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tidewatch.llm.pieces import RUN_BYTES, PieceStore, in_slices
from tidewatch.llm.simple8b import block_bounds, pack, unpack
from tidewatch.llm.words import NOT_SPACE, text_runs

# Documents that are packed or unpacked at a time.
ROWS = 1024
# Words of these letters and marks become the same tokens whether the marks touch them or not.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-į]+)([.,;:!?]*)")


def _byte_letters() -> np.ndarray:
    """Code points that stand for bytes in byte-level vocabularies: visible ones for themselves, the rest from U+0100 on."""
    visible = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
    letters = np.where(visible, np.arange(256), 0xFF + np.cumsum(~visible))
    letters[ord(" ")] = ord(" ")
    return letters.astype("<u4")


class WordTokenizer:
    """A tokenizer of the tokenizers library with lower-case words that end in `</w>`, run once per distinct word.

    Plain words go to the tokenizer's BPE model many at a time, in the form that
    its earlier steps would give them; all others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._load()

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters = _byte_letters()
        self.store = PieceStore(np.int32)

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __setstate__(self, state: dict) -> None:
        self.definition = state["definition"]
        self._load()

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per word and all ids in order."""
        parts, split, rest = [], np.zeros(len(words), np.int64), []
        for i, word in enumerate(words):
            found = PLAIN_WORD.fullmatch(word)
            if found is None:
                rest.append(i)
            elif found[2]:
                parts += found.groups()
                split[i] = 2
            else:
                parts.append(word)
                split[i] = 1
        text = self.letters[np.frombuffer(" ".join(parts).lower().encode(), np.uint8)].tobytes().decode("utf-32-le")
        plain = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        part_ends = np.append(0, np.flatnonzero(self.ends_word[plain]) + 1)
        count = np.diff(part_ends[np.append(0, np.cumsum(split))])
        others = self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        count[rest] = [len(x.ids) for x in others]
        ids = np.zeros(int(count.sum()), np.int32)
        is_rest = np.repeat(split == 0, count)
        ids[~is_rest] = plain
        ids[is_rest] = [i for x in others for i in x.ids]
        return count, ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the bounds of each text's ids; a null text has none."""
        parts, bounds = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, run in text_runs(texts, RUN_BYTES):
            start, end, first = run.spans(NOT_SPACE)

            def make(at: np.ndarray, data=run.data.tobytes(), start=start, end=end) -> tuple[np.ndarray, np.ndarray]:
                return self._word_ids([data[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)])

            count, ids = self.store.values(run.keys(start, end), make)
            bounds.append(bounds[-1][-1] + np.concatenate([[0], np.cumsum(count)])[first[1:]])
            parts.append(ids)
        return np.concatenate(parts), np.concatenate(bounds)


def _with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenize whole texts, add `end_id` to each and write them to the new folder `path` in ascending order of ID.

    Null IDs come first, rows of one ID in the order of their texts; a null text counts as empty.
    The tokenizer's tokens must not span white space.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        before = 0
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            ids, bounds = _with_end(*shared.value.encode(batch["_text"]), end_id)
            blocks, first_block = block_bounds(bounds)
            words, first_word = pack(ids, blocks)
            of_text = first_word[first_block]
            block_words = first_word[:-1] - np.repeat(of_text[:-1], np.diff(first_block))
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch[id_col], pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(first_block.astype(np.int32)), pa.array(block_words.astype(np.int32))),
                 _binary(words, of_text * 8)],
                ["part", id_col, "start_in_part", "n_tokens", "block_words", "words"])
            before += int(bounds[-1])

    rows = docs.select(id_col, F.col(text_col).alias("_text"))
    ordered = rows.repartitionByRange(id_col).sortWithinPartitions(id_col, "_text")
    id_type = rows.schema[id_col].dataType.simpleString()
    ordered.select(F.spark_partition_id().alias("part"), id_col, "_text").mapInArrow(
        packed, f"part int, `{id_col}` {id_type}, start_in_part long, n_tokens long, block_words array<int>, words binary"
    ).write.parquet(path)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values that are the byte ranges of `data` between `bounds`."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(
        np.ascontiguousarray(data))]).cast(pa.binary())


@F.arrow_udf(BinaryType())
def _token_bytes(n_tokens: pa.Array, block_words: pa.Array, words: pa.Array) -> pa.Array:
    np.seterr(over="ignore")
    return in_slices(_unpacked, n_tokens, block_words, words, rows=ROWS)


def _unpacked(n_tokens: pa.Array, block_words: pa.Array, words: pa.Array) -> pa.Array:
    count = n_tokens.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(count)])
    blocks, first_block = block_bounds(bounds)
    packed = np.frombuffer(b"".join(words.to_pylist()), np.uint64)
    size = np.array([len(w) // 8 for w in words.to_pylist()], np.int64)
    first = np.repeat(np.cumsum(size) - size, np.diff(first_block)) + block_words.flatten().to_numpy(zero_copy_only=False)
    ids = unpack(packed, np.append(first, len(packed)), np.diff(blocks)).astype("<u4")
    return _binary(ids, bounds * 4)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a token folder: ID, start (ids of all documents before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers in one binary value.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("_size"))  # one row for each writing task
    before = sizes.select("part", (F.sum("_size").over(Window.orderBy("part")) - F.col("_size")).alias("_before"))
    return files.join(F.broadcast(before), "part").select(
        id_col, (F.col("_before") + F.col("start_in_part")).alias("start"), "n_tokens",
        _token_bytes("n_tokens", "block_words", "words").alias("ids"))
