"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges (``node``, ``other``).

    Returns ``node`` and ``component``, the smallest node it reaches, for each
    node that has an edge to another.  Each round hangs the neighbours of every
    node on their smallest, first the larger ones, then the smaller ones, until
    only stars are left; the number of rounds grows with the logarithm of the
    component's size.  Each step's result is checkpointed, so a lost executor
    costs one step.  A node's neighbours are never gathered in one place.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = edges.where("node != other").distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("other", "node"))
        low = _lowest(both)
        larger = both.where("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        # A node without smaller neighbours is its own lowest, and keeps its larger ones.
        edges = larger.where("node != other").distinct().checkpoint()
        low = _lowest(edges)
        smaller = edges.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = smaller.where("node != other").union(low).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select("node", F.col("other").alias("component"))


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself; stored, so that a join with a hub's edges can be split."""
    return edges.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low")).checkpoint()


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("node", "other").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())
