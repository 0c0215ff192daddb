"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet
and read again as the next one's documents.  All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.context import fresh_location
from regionlens.llm import mixing, pieces, quality, simhash, substrings
from regionlens.llm.runs import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; short ones may stay, those full of symbols may not."""
    return quality.keep_good(docs, quality.Rules(min_words=1, max_symbols=0.05))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too."""
    return substrings.cut_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for, in the order of the mix."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece numbers of each document."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result stays in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    place = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
