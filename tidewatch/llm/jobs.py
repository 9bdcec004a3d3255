"""Jobs over a folder of text tables: documents, pages and benchmark, each stored as Parquet."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.byte_bpe import byte_pair_codec, ids_digest
from tidewatch.llm.decontamination import find_benchmark_items
from tidewatch.llm.language_id import fit_language_model, identify_languages
from tidewatch.llm.licence_scan import joined_labels, licence_scanner
from tidewatch.llm.line_rules import judge_documents
from tidewatch.llm.markov import fit_markov_model, score_texts
from tidewatch.llm.near_duplicates import near_duplicate_groups
from tidewatch.llm.page_text import page_text_extractor
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.session import checkpoint_root


# Texts are long, so fewer rows than usual go to Python at a time.
ROWS_PER_BATCH = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to ROWS_PER_BATCH rows, unless they are smaller already."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(name))
    if rows <= 0 or rows > ROWS_PER_BATCH:
        spark.conf.set(name, ROWS_PER_BATCH)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, by its own words and by the lines its host repeats."""
    return judge_documents(_table(spark, source_dir, "documents")).drop("text_key")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 of 100 shared shingles."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"), percent=85)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    extract = page_text_extractor(spark)
    return _table(spark, source_dir, "pages").select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    encode, decode = byte_pair_codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = _table(spark, source_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the place of the copy."""
    return find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by a hash of their IDs, is held out from training."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_languages(docs, model).alias("_found")).select(
        "doc_id", "held_out", "_found.*")


def packed_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as packed token files in ID order, then list place, size and checksum of each as read back."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    scan = licence_scanner(spark)
    found = _table(spark, source_dir, "documents").select("doc_id", scan("text").alias("f"))
    return found.select(
        "doc_id", F.col("f.n_words").alias("n_words"), F.col("f.n_phrases").alias("n_base"),
        F.col("f.first_phrase").alias("first_word"), F.col("f.last_phrase").alias("last_word"),
        joined_labels(F.col("f.phrase_labels")).alias("base_labels"),
        joined_labels(F.concat("f.phrase_labels", "f.spans.label")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("f.spans.share"), F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents, by a hash of their IDs, is held out from training."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = fit_markov_model(docs.where(~held_out))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
