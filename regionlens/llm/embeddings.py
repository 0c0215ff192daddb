"""Near-duplicate embeddings: sign hashing, exact cosines, components.

Random hyperplanes give each vector a sign code in several tables; vectors
that share a code in some table are compared exactly.  The code length follows
the number of vectors, and the number of tables follows from the code length
and the share of links at the threshold that may be missed.  A crowded code is
cut into tiles, and each pair of tiles is compared by itself.  A pair counts
in the first table where it meets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir, stored_copy
from regionlens.llm.batches import whole_groups
from regionlens.llm.components import connected_components
from regionlens.llm.simhash import smallest_labels

TILE_ROWS = 1_000


def table_shape(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """Bits of a code, and the number of tables that miss a link at the threshold with chance ``missed`` at most."""
    bits = max(6, round(math.log2(max(1, vectors) / 200)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-agree))


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """Codes of shape (vectors, tables): the signs against each table's hyperplanes.

    Vectors and planes are rounded to whole numbers whose sums are exact, so a
    vector has the same codes in every batch.
    """
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    whole = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * (1 << 16))
    signs = (whole @ np.rint(planes * (1 << 10)) > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    missed: float = 0.0005,
    seed: int = 11,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """One row per vector: the key, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of ``threshold`` or more, in double precision, are
    linked.  ``n_links`` counts the vectors linked directly, ``component_id``
    is the smallest key that links reach, and ``kept`` marks the vector that
    has it.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, as do rows with a null key; vectors of
    different lengths are never compared.  Equal vectors are compared once.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    # Floats travel as they are, and become doubles where they are compared.
    kind = "array<float>" if embeddings.select(embeddings[f"`{vector}`"]).dtypes[0][1] == "array<float>" else "array<double>"
    rows = embeddings.select(embeddings[f"`{key}`"].alias("key"), embeddings[f"`{vector}`"].cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("key").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), F.col("vector")))
    classes = (
        rows.where("vector is not null").groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")).checkpoint()
    )
    bits, tables = table_shape(classes.count(), threshold, missed)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = whole.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                batch = whole.filter(pa.array(lengths == length))
                codes = sign_codes(_matrix(batch.column("vector")), bits, tables, seed)
                for table in range(tables):
                    columns = [pa.array(np.full(len(codes), value, np.int32)) for value in (length, table)]
                    columns += [pa.array(codes[:, table].astype(np.int32)), *batch.columns]
                    yield pa.RecordBatch.from_arrays(columns, names=["length", "tab", "code", *batch.schema.names])

    coded = classes.mapInArrow(spread, f"length int, tab int, code int, vector {kind}, id bigint, copies bigint")
    group = ["length", "tab", "code"]
    # Codes cost little to compute again, and counting needs no vectors.
    crowd = coded.groupBy(*group).count().select(*group, F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    # The few crowded codes are stored, so that Spark knows their size and need not shuffle the vectors to join them.
    tiled = coded.join(stored_copy(crowd.where("tiles > 1"), "crowded-codes"), group, "left").fillna(1, ["tiles"]).withColumn("tile", tile)
    met = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("tile", other).alias("a"), F.greatest("tile", other).alias("b")),
    )
    tiled = tiled.withColumn("met", F.explode(met)).select(*group, "met.*", "tile", "id", "copies", "vector")

    def group_key(batch):
        keys = np.empty(batch.num_rows, [(str(i), "i4") for i in range(5)])
        for i in range(5):
            keys[str(i)] = batch.column(i)
        return keys

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group_key):
            for part in _groups(table.combine_chunks(), group_key):
                ids, links, labels = _compare_tiles(part, threshold, lambda vectors: sign_codes(vectors, bits, tables, seed))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(labels)], names=["id", "links", "label"])

    keys = [*group, "a", "b"]
    found = tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id bigint, links bigint, label bigint").checkpoint()
    linked = connected_components(found.select(F.col("id").alias("node"), F.col("label").alias("other")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, "id", "left")
        .join(linked, F.col("id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("same"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .checkpoint()
    )
    return rows.join(named, F.col("vector") == F.col("same"), "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(False)).alias("kept"),
    )


def _groups(table: pa.Table, key) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches():
        keys = key(batch)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        for start, size in zip(starts, np.diff(np.r_[starts, len(keys)])):
            if size > 1:
                yield batch.slice(start, size)


def _compare_tiles(part: pa.RecordBatch, threshold: float, codes_of: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each member of two tiles (or one with itself) and the smallest id that they reach there."""
    length, table, _, a, b = (part.column(i)[0].as_py() for i in range(5))
    tile, ids, copies = (part.column(i).to_numpy() for i in (5, 6, 7))
    order = np.argsort(ids, kind="stable")
    tile, ids, copies = tile[order], ids[order], copies[order]
    vectors = _matrix(part.column(8))[order]
    codes = codes_of(vectors)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left = np.flatnonzero(tile == a)
    right = np.flatnonzero(tile == b)
    i, j = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
    i, j = left[i], right[j]
    if a == b:
        i, j = i[i < j], j[i < j]
    first = np.ones(len(i), bool)
    for earlier in range(table):
        first &= codes[i, earlier] != codes[j, earlier]
    i, j = i[first], j[first]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    some = links > 0
    return ids[some], links[some].astype(np.int64), ids[smallest_labels(len(ids), i, j)][some]
