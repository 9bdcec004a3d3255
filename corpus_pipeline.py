"""Corpus preparation from raw documents to tokens.

Each stage takes (spark, docs, source_dir) and returns what it keeps; `run`
writes every stage as Parquet to the shared checkpoint folder, and the next one
reads it from there, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.byte_bpe import byte_pair_codec
from tidewatch.llm.decontamination import remove_contaminated
from tidewatch.llm.jobs import tokenizer_file, use_small_batches
from tidewatch.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from tidewatch.llm.line_rules import clean_documents
from tidewatch.llm.near_duplicates import drop_near_duplicates
from tidewatch.sources.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist of their host's own lines; cut such lines elsewhere."""
    use_small_batches(spark)
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def language_filter(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter and give the others the predicted language.

    If no document has a language to learn from, those with a letter stay as they are.
    """
    use_small_batches(spark)
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", identify_languages(docs, model))
    return found.where(F.col("_found.lang_pred") != UNDETERMINED).select(
        *(F.col("_found.lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns))


def near_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    use_small_batches(spark)
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def tokenization(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    use_small_batches(spark)
    encode, decode = byte_pair_codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", encode("text").alias("ids"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          (decode("ids") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_filter),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokenization),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
