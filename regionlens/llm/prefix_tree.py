"""Conversations as a tree of shared beginnings.

Conversations that begin with the same turns share that part of the tree, which
shows how much of a corpus is said again and again: retries, branches, and
prompts that many conversations open with.

A node is known by running hashes of its turns, so every conversation finds its
own nodes without meeting another.  Sums over whole subtrees are taken in bands
of ``BAND`` turns.  Within its band a node counts towards each node above it;
the tops of the bands are a tree of the same kind with only every ``BAND``-th
turn, which is summed first in the same way; and each top then counts towards
the nodes of the band above it.  So a node meets at most twice ``BAND`` others,
and the number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir

BAND = 8
_WORD = r"[^\x20\x09-\x0D]+"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's nodes from the root down: ``conv_id``, ``node``, ``words`` of its last turn, and whether it ends there."""
    said = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    # Texts are hashed and counted where they are read; only numbers are shuffled.
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(1).alias("said"), "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
        F.regexp_count(said[1], F.lit(_WORD)).alias("words"),
    )
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"))
    none = F.lit(0).cast("bigint")
    roots = ids.distinct().select("conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), none, none, F.lit(0))
    talk = Window.partitionBy("conv_id").orderBy("said", "turn", "a", "b")
    rows = roots.toDF(*rows.columns).union(rows).withColumn("depth", F.row_number().over(talk) - 1)
    upto = Window.partitionBy("conv_id").orderBy("depth")
    begun = upto.rowsBetween(Window.unboundedPreceding, 0)
    # A turn's hashes depend on its place, so the exclusive or of all says which turns came in which order.
    placed = [F.when(F.col("said") == 1, F.xxhash64("depth", *pair)).otherwise(none) for pair in (("a", "b"), ("b", "a"))]
    node = F.struct("depth", *[F.bit_xor(mark).over(begun).alias(name) for mark, name in zip(placed, ("high", "low"))])
    return rows.select("conv_id", node.alias("node"), "words", F.lead("depth").over(upto).isNull().alias("ends"))


def _lineage(paths: DataFrame) -> DataFrame:
    """Per node, ``line``: up to ``BAND`` nodes above it on these paths, from the highest, and itself."""
    order = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(-BAND, 0)
    return paths.select("node", F.collect_list("node").over(order).alias("line")).groupBy("node").agg(F.first("line").alias("line"))


def _sums(rows: DataFrame, above: Column, measures: list[str]) -> DataFrame:
    each = rows.select(F.explode(above).alias("node"), *measures)
    return each.groupBy("node").agg(*[F.sum(name).alias(name) for name in measures])


def subtree_sums(paths: DataFrame, own: DataFrame, deepest: int, stride: int = 1) -> DataFrame:
    """Sums of the measures of ``own`` (``node`` and measures) over each node and all below it.

    ``paths`` (``conv_id``, ``node``) holds every ``stride``-th node of each
    conversation, and ``deepest`` is the greatest depth among them.
    """
    measures = [name for name in own.columns if name != "node"]
    lines = _lineage(paths).checkpoint()
    step = F.col("node.depth") / stride
    within = (step % BAND + 1).cast("int")
    rows = own.join(lines, "node")
    band = _sums(rows, F.slice("line", -within, within), measures)
    if deepest // stride < BAND:
        return band
    band = band.checkpoint()
    is_top = step % BAND == 0
    tops = subtree_sums(paths.where(is_top), band.where(is_top), deepest, stride * BAND)
    below = tops.join(lines, "node").where("node.depth > 0")
    return _sums(band.union(_sums(below, F.slice("line", 1, BAND), measures)), F.array("node"), measures)


def _digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are first joined in blocks, then hashed in order as they stream by, so
    any number of equal conversations takes little memory.
    """
    block = F.shiftright("conv_id", 13)
    blocks = ends.groupBy("node", block.alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = whole = None
        for batch in batches:
            done = {"depth": [], "high": [], "low": [], "ends_sha256": []}
            for *own, ids in zip(*[batch.column(name).to_pylist() for name in ("depth", "high", "low", "ids")]):
                if own == node:
                    whole.update(b",")
                else:
                    if node:
                        for values, value in zip(done.values(), (*node, whole.hexdigest())):
                            values.append(value)
                    node, whole = own, hashlib.sha256()
                whole.update(ids.encode())
            yield pa.RecordBatch.from_pydict(done, schema)
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, ([x] for x in (*node, whole.hexdigest())))), schema)

    schema = pa.schema([("depth", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    dealt = blocks.select("node.*", "block", "ids").repartition("depth", "high", "low")
    hashed = dealt.sortWithinPartitions("depth", "high", "low", "block").select("depth", "high", "low", "ids").mapInArrow(
        digest, "depth int, high bigint, low bigint, ends_sha256 string"
    )
    return hashed.select(F.struct("depth", "high", "low").alias("node"), "ends_sha256")


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations (``conv_id``, ``turn``, ``role``, ``text``), one row per node.

    A node of depth d stands for a sequence of d turns; its members are the
    conversations that start with it.  Returns ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``, NULL for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included), ``saved_tokens`` (words
    said again in its subtree: each node's last turn, once for every member but
    one) and ``ends_sha256`` (hash of the members that end with it).

    Turns are ordered by number, nulls first; equal numbers in a fixed order,
    and repeated rows stay.  Null roles and texts are empty.  Rows without a
    ``conv_id`` and other columns are ignored.  ``conversations`` may list ids
    (``conv_id``) that have no turns; they are members of the root only.
    Without any conversation there is no node.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = _paths(turns, conversations).checkpoint()
    deepest = paths.agg(F.max("node.depth")).first()[0] or 0
    parent = F.lag("node").over(Window.partitionBy("conv_id").orderBy("node.depth"))
    nodes = paths.withColumn("parent", parent).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        F.first("parent").alias("parent"), F.bool_and("ends").cast("long").alias("n_leaves"),
    ).checkpoint()
    own = nodes.select("node", "n_leaves", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves")
        .join(subtree_sums(paths.select("conv_id", "node"), own, deepest), "node")
        .join(children, "node", "left")
        .join(_digests(paths.where("ends").select("node", "conv_id")), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
        )
    )
