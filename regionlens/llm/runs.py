"""Ready-made runs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.context import fresh_location
from regionlens.llm import embeddings, language_model, licenses, mixing, pieces, quality, secrets, simhash, substrings, tokens


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.find_near_duplicates(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    plan = mixing.plan_mix(_documents(spark, data_dir))
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return plan.select(*first, *[name for name in plan.columns if name not in first])


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embeddings.find_near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cutting repeated passages of 200 bytes leaves of every document."""
    cut = substrings.remove_repeats(_documents(spark, data_dir))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return tokens.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece numbers of every document, and whether they decode to its text."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge(_documents(spark, data_dir).select("doc_id", "text"))
    first = [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    ]
    return judged.select(*first, *[name for name in judged.columns if name not in first])


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(_documents(spark, data_dir))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_documents(spark, data_dir), held_out)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, searched with a new ledger."""
    found = secrets.scan(_documents(spark, data_dir), fresh_location(spark, "secret-ledger"))
    return secrets.summarize(found, ["assign", "access", "hex"])
