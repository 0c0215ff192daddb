"""Mixing of document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the running word count of its source divided by the source's target.
Served in the order of finish times, all sources reach their targets together,
at time one, where the budget is spent and the queue is cut.  A source whose
target exceeds its size is served a second time from its start.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir
from regionlens.llm.identity import identity, one_of_each

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take ``weights`` in turn, by code point and null last, and share
    ``share`` times all words.  No source gets more than ``repeats`` times its
    size; what it leaves goes to the others by weight.  One row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    before = F.coalesce(F.sum("_cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * share
    # With the sources that fill up first set aside, the highest level that the rest reaches is the common one.
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * float(repeats))
        .withColumn("_level", (budget - before) / behind)
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_cap", "_level")
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 7,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    shuffle_by: str | None = None,
) -> DataFrame:
    """What the mix takes of each document.

    Returns one row per row of ``docs``: the key, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of the source), ``taken`` (words, repeats
    counted) and ``finish`` (virtual finish time of the first serving).  The
    document at the cut is taken in part.  A null text has no words; null
    sources form one source; a document without words is never taken.  The
    order depends on the key and ``seed`` alone, so reruns agree; ``shuffle_by``
    names a column, or a field of the key, to hash in place of the key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        docs[f"`{key}`"].alias("key"),
        docs[f"`{source}`"].alias("source"),
        F.coalesce(F.regexp_count(docs[f"`{text}`"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(shuffle_by or f"`{key}`").cast("string"), F.lit(seed)), 1).alias("turn"),
    ).checkpoint()
    # Groups are summed, then counted through: as many groups as rows in each, so that neither grows large.
    groups = 1 + math.isqrt(rows.count())
    rows = rows.withColumn("part", F.floor(F.col("turn") / F.lit(2.0**63) * groups))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("ahead", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("part_size")
    targets = source_targets(sizes, weights, share, repeats)
    parts = parts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    parts = parts.withColumnsRenamed({"source": "name", "part": "number"})
    within = Window.partitionBy("source", "part").orderBy("turn", "key").rowsBetween(Window.unboundedPreceding, 0)
    served = rows.join(parts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("number")))
    done = F.col("ahead") + F.sum("size").over(within)
    taken = F.lit(0)
    for serving in range(repeats):
        left = F.round("target").cast("long") - serving * F.col("source_size") - (F.col("done") - F.col("size"))
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return served.withColumn("done", done).select(
        F.col("key").alias(key),
        "source",
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
        F.try_divide(F.col("done"), F.col("target")).alias("finish"),
    )


def mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixed documents, in the order of their virtual finish times.

    A document served twice gives two rows.  One at the cut is served whole or
    not at all, whichever leaves its source nearer the target, so no text loses
    its end.  Takes the options of ``plan_mix``.  Rows with a null or repeated
    key are documents of their own, equal rows too.
    """
    source = options.pop("source", "source")
    marked = docs.select(
        identity(docs, key).alias("own"), docs[f"`{source}`"].alias("source"), docs[f"`{text}`"].alias("text")
    )
    plan = plan_mix(marked, key="own", shuffle_by="own.key", **options).where("taken > 0")
    plan = plan.withColumn("servings", F.floor(F.col("taken") / F.col("size") + 0.5)).where("servings > 0").checkpoint()
    docs = one_of_each(docs, key, plan.groupBy("own").count().where("count > 1").select("own"))
    servings = F.transform(
        F.sequence(F.lit(0), F.col("servings") - 1),
        lambda i: F.col("finish") + i * F.col("source_size") / F.col("target"),
    )
    plan = plan.select(F.col("own").alias("_own"), F.explode(servings).alias("_finish"))
    served = docs.join(plan, identity(docs, key) == plan["_own"])
    return served.sort("_finish", "_own").select(*[f"`{name}`" for name in docs.columns])
