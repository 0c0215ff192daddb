"""Rows told apart by their key and content, where keys may be null or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identity(docs: DataFrame, key: str) -> Column:
    """The key and a hash of the whole row; never null, and ordered by the key first."""
    return F.struct(docs[f"`{key}`"].alias("key"), F.xxhash64(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))


def one_of_each(docs: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """``docs`` with a single row for each identity listed in ``repeated`` (``own``).

    Only rows that repeat are compared as a whole.
    """
    if repeated.isEmpty():
        return docs
    same = identity(docs, key) == repeated["own"]
    return docs.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").distinct())
