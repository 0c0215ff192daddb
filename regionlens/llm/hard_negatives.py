"""Hard negatives for training embeddings: near rows of another label.

Scores are exact inner products of whole-number vectors, found by table lookup.
For every eight components of an anchor, a table holds the sums of all their
subsets.  Rows are stored as bit planes, one byte for eight components, so a
byte picks its sum from the table; the sums of a plane are added, and planes
from the highest down are doubled and added.

Anchors and rows meet in a grid of blocks of bounded size.  The grid is run
twice: first for each anchor's nearest rows of its own label, then for the rows
of other labels that score just below them.  Only the best few of each block
leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir

# Rows and anchors of a block, about.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
# Rows and anchors scored at a time, so that their scores stay in a core's cache.
_TILE = (4_096, 64)


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of whole numbers (rows by components) as bytes: rows, planes from the lowest, eight components each."""
    return np.stack([np.packbits((values >> plane & 1).astype(bool), axis=1, bitorder="little") for plane in range(planes)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight components, the sums over each subset of them: group, subset as a byte, anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + padded[bit::8, None]
    return tables


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of anchors (by components) with rows given as bit planes: anchor by row."""
    found = np.empty((len(anchors), len(planes)), anchors.dtype)
    rows_at_once, anchors_at_once = _TILE
    for left in range(0, len(anchors), anchors_at_once):
        tables = subset_sums(anchors[left : left + anchors_at_once])
        for top in range(0, len(planes), rows_at_once):
            tile = planes[top : top + rows_at_once]
            total = np.zeros((len(tile), tables.shape[2]), anchors.dtype)
            for plane in range(planes.shape[1] - 1, -1, -1):
                total <<= 1
                for group, table in enumerate(tables):
                    total += table[tile[:, plane, group]]
                if plane == planes.shape[1] - 1:  # the sign's plane
                    np.negative(total, out=total)
            found[left : left + anchors_at_once, top : top + rows_at_once] = total.T
    return found


def _best(scored: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of ``rows`` (ascending) with the highest scores, ties by the smaller."""
    values = scored[rows]
    if len(rows) > n:
        least = np.partition(values, len(rows) - n)[len(rows) - n]
        rows, values = rows[values >= least], values[values >= least]
    return rows[np.argsort(-values, kind="stable")[:n]]


def _in_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], function: Callable, schema: str) -> DataFrame:
    """``function`` of each block of anchors with each block of rows, as Arrow tables."""
    across, down = (max(1, -(-size // most)) for size, most in zip(sizes, (BLOCK_ANCHORS, BLOCK_ROWS)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("across", own(across)).withColumn("down", every(down))
    right = rows.withColumn("down", own(down)).withColumn("across", every(across))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(function, schema)


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each key by score, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are
    multiplied by ``scale`` and rounded down, and scores are exact inner
    products of these.  An anchor's positives are its ``positives`` best other
    rows of the same label; a positive's negatives are the ``negatives`` best
    rows of other labels whose scores are within ``percent`` of the positive's.
    Equal scores go by the smaller ``vec_id``; fewer rows are returned where
    there are fewer.  A positive that scores below zero has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, label or
    vector, or with a component that is null or not finite, take no part.  Of
    rows with the same id, one counts: the least by label, then vector.
    Shorter vectors are as if filled with zeros.  Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    x = F.transform("embedding", lambda value: value.cast("double"))
    finite = F.forall(x, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda value: F.floor(value * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    one = F.min(F.struct("label", whole.alias("x"), is_anchor.alias("is_anchor"))).alias("one")
    rows = usable.groupBy("vec_id").agg(one).select("vec_id", "one.*").checkpoint()
    size = rows.agg(
        F.count_if("is_anchor"), F.count("*"), F.max(F.size("x")),
        F.greatest(F.max(F.array_max("x")), -F.min(F.array_min("x")), F.lit(1)),
    ).first()
    n_anchors, n_rows, width, most = size[0], size[1], max(size[2] or 0, 1), int(size[3])
    planes = most.bit_length() + 1
    reach = width * 4**planes  # above every score and every sum on the way to it
    if reach * max(100, *percent) >= 1 << 63:
        raise ValueError(f"components up to {most} with scale {scale} are too large for exact scores")
    number = np.int32 if reach < 1 << 31 else np.int64

    def matrix(column) -> np.ndarray:
        filled = np.zeros((len(column), width), np.int64)
        for row, values in zip(filled, column):
            values = values.values.to_numpy(zero_copy_only=False)
            row[: len(values)] = values
        return filled

    def pack(batches):
        for batch in batches:
            packed = bit_planes(matrix(batch.column("x")), planes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in packed], pa.binary())],
                ["vec_id", "label", "planes"],
            )

    kinds = dict(rows.dtypes)
    packed = rows.select("vec_id", "label", "x").mapInArrow(pack, f"vec_id {kinds['vec_id']}, label {kinds['label']}, planes binary")
    anchors = rows.where("is_anchor").select("vec_id", "label", "x")

    def scored(left: pa.Table, right: pa.Table):
        """Ids and labels of both sides, and the scores of each anchor in turn; rows are sorted by id."""
        right = right.sort_by("vec_id")
        bits = np.frombuffer(b"".join(right["planes"].to_pylist()), np.uint8).reshape(len(right), planes, -(-width // 8))
        ids, labels = (right[name].to_numpy() for name in ("vec_id", "label"))
        for start in range(0, len(left), _TILE[1]):
            part = left.slice(start, _TILE[1])
            for row, values in zip(part.drop_columns("x").to_pylist(), scores(matrix(part["x"]).astype(number), bits)):
                yield row, values, ids, labels

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for anchor, values, ids, labels in scored(left, right) if len(left) and len(right) else ():
            same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
            found += [(anchor["vec_id"], ids[row], values[row]) for row in _best(values, same, positives)]
        return _table(found, near_schema)

    def below(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        low, high = percent
        for anchor, values, ids, labels in scored(left, right) if len(left) and len(right) else ():
            bounds = [(one["vec_id"], one["score"]) for one in anchor["positives"] if one["score"] >= 0]
            hundred = values.astype(np.int64) * 100
            least, greatest = (limit((score for _, score in bounds), default=0) for limit in (min, max))
            others = np.flatnonzero((labels != anchor["label"]) & (hundred >= low * least) & (hundred <= high * greatest))
            for positive, score in bounds:
                fit = others[(hundred[others] >= low * score) & (hundred[others] <= high * score)]
                found += [(anchor["vec_id"], positive, score, ids[row], values[row]) for row in _best(values, fit, negatives)]
        return _table(found, below_schema)

    key = "int64" if kinds["vec_id"] == "bigint" else "int32"
    near_schema = pa.schema([("anchor_id", key), ("vec_id", key), ("score", "int64")])
    below_schema = pa.schema([("anchor_id", key), ("positive_id", key), ("positive_score", "int64"), ("vec_id", key), ("score", "int64")])
    ddl = lambda schema: ", ".join(f"{field.name} {'bigint' if field.type == pa.int64() else 'int'}" for field in schema)

    sizes = (n_anchors, n_rows)
    same_label = _first(_in_blocks(anchors, packed, sizes, near, ddl(near_schema)), ["anchor_id"], positives)
    bounds = same_label.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    hard = _in_blocks(anchors.join(bounds, "vec_id"), packed, sizes, below, ddl(below_schema))
    return _first(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array([int(value) for value in column], field.type) for column, field in zip(columns, schema)], schema=schema)
