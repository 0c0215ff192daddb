"""Removal of byte strings that repeat anywhere in a corpus.

Sorting every suffix of a corpus would multiply its size.  Here only some
suffixes are sorted: of every ``length`` bytes, the one whose first ``GRAM``
bytes have the least hash.  Equal strings choose the same suffix, so strings
that repeat meet next to each other.

Neighbouring strings that choose the same suffix form a run, one row to sort.
Sampled splitters deal the rows by their suffix's first bytes into ranges,
which are sorted by these bytes, then by the run's whole content.  Runs with
equal content repeat throughout.  Where only the suffix's start agrees, and at
the ends of a range, the run is cut into groups of eight strings, counted from
its suffix.  The strings of a group have all but seven bytes on either side in
common, so the groups are sorted and compared in the same way, and what is
still open is compared string by string.  Stretches of text are compared by
64-bit hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir
from regionlens.llm.batches import slices

GRAM = 48
# Strings of one text looked at together; a run may be cut anywhere.
PIECE = 1 << 20

_rng = np.random.default_rng(2024)
_BYTE = _rng.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a text, from running sums over its bytes."""

    def __init__(self, data: np.ndarray):
        while len(_powers[0]) <= len(data):
            n = len(_powers[0])
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, n, 2**64))])
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers[0][: len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * _powers[1][starts])

    def every(self, length: int) -> np.ndarray:
        """Of each ``length`` bytes in turn."""
        sums = self._sums[length:] - self._sums[:-length]
        return _mixed(sums * _powers[1][: len(sums)])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def runs(text: bytes, length: int, piece: int = PIECE) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings: first start, number of starts, suffix hash and content hash."""
    for begin in range(0, len(text) - length + 1, piece):
        data = np.frombuffer(text, np.uint8)[begin : begin + piece + length - 1]
        hashes = Hashes(data)
        grams = hashes.every(GRAM)
        least = sliding_least(grams, length - GRAM + 1)
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
        first = np.flatnonzero(new)
        end = np.r_[first[1:], len(least)]
        yield first + begin, end - first, least[first], hashes.between(first, end + length - 1)


def groups(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Groups of strings from runs: first start, number, common hash, bytes before and after it.

    The two last hold seven bytes each, those that no string of the group has
    as zero, and the place of the first and last string in the group on top.
    """
    hashes, width = Hashes(text), length - GRAM + 1
    grams = hashes.every(GRAM)
    suffix = np.array([start + int(grams[start : start + width].argmin()) for start in starts.tolist()])
    top, low = (suffix - starts) // 8, (suffix - starts - counts + 1) // 8
    many = top - low + 1
    run = np.repeat(np.arange(len(starts)), many)
    zero = suffix[run] - 8 * (top[run] - _within(many)) - 7  # start of the group's first string, were it whole
    first = np.maximum(starts[run], zero) - zero
    last = np.minimum((starts + counts)[run] - 1, zero + 7) - zero
    before, after = (place.astype(np.uint64) << np.uint64(56) for place in (first, last))
    for i in range(7):
        shift = np.uint64(8 * i)
        before |= np.where(i >= first, text[np.maximum(zero + i, 0)], 0).astype(np.uint64) << shift
        after |= np.where(i < last, text[np.minimum(zero + length + i, len(text) - 1)], 0).astype(np.uint64) << shift
    return zero + first, last - first + 1, hashes.between(zero + 7, zero + length), before, after


def strings(common: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each string of some groups: the row of its group, and its hash."""
    top = np.uint64(56)
    first, last = ((side >> top).astype(np.int64) for side in (before, after))
    many = last - first + 1
    row = np.repeat(np.arange(len(common)), many)
    place = (first[row] + _within(many)).astype(np.uint64)
    inner = (np.uint64(1) << place * np.uint64(8)) - np.uint64(1)
    seven = (np.uint64(1) << top) - np.uint64(1)
    found = _mixed(common[row] + place)
    found = _mixed(found ^ _mixed((before[row] & seven & ~inner) + np.uint64(1)))
    return row, _mixed(found + _mixed((after[row] & inner) + np.uint64(2)))


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def with_neighbours(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    """Sorted rows, whether each equals the row before and after in each column, and the range's first and last row."""
    held, before = None, None
    for batch in _and_end(batches):
        if batch is not None and not batch.num_rows:
            continue
        if batch is None and held is None:
            return
        rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
        n = rows.num_rows - (batch is not None)
        if n:
            values = [rows.column(rows.schema.get_field_index(name)).to_numpy() for name in names]
            ends = np.zeros((2, n), bool)
            ends[0, 0], ends[1, -1] = before is None, batch is None
            same = []
            for i, column in enumerate(values):
                equal = column[1:] == column[:-1]
                same.append((np.r_[before is not None and before[i] == column[0], equal][:n], np.r_[equal, False][:n]))
            yield rows.slice(0, n), same, ends
            before = [column[n - 1] for column in values]
        held = rows.slice(n)


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def repeated_spans(docs: DataFrame, length: int, piece: int = PIECE) -> DataFrame:
    """Spans of starts (``start``, ``n``) of strings that repeat, per text (``doc``, ``size``).

    ``docs`` has ``doc``, ``size`` and ``text`` (bytes).  Texts of equal
    ``doc`` and ``size`` must be equal; each counts by itself.
    """

    place_n = ["doc", "size", "start", "n"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                doc, size, text = (column.to_pylist() for column in batch.columns)
                found = [(i, run) for i, own in enumerate(text) for run in runs(own, length, piece)]
                if not found:
                    continue
                many = [len(run[0]) for _, run in found]
                start, n, lead, content = (np.concatenate(part) for part in zip(*(run for _, run in found)))
                columns = [lead.view(np.int64), content.view(np.int64)]
                columns += [np.repeat([doc[i] for i, _ in found], many), np.repeat(np.int32([size[i] for i, _ in found]), many)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(start, pa.int32()), pa.array(n, pa.int32())],
                    names=["lead", "content", "doc", "size", "start", "n"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ((lead_a, lead_b), (same_a, same_b)), ends in with_neighbours(batches, ["lead", "content"]):
            whole = (lead_a & same_a) | (lead_b & same_b)
            partly = (lead_a & ~same_a) | (lead_b & ~same_b) | ends.any(axis=0)
            kept = pa.RecordBatch.from_arrays(
                [*rows.columns[2:], pa.array(whole), pa.array(partly)], names=["doc", "size", "start", "n", "whole", "partly"]
            )
            yield kept.filter(pa.array(whole | partly))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, size, packed, some in zip(*(column.to_pylist() for column in batch.columns)):
                text = np.frombuffer(_unpacked(packed, size), np.uint8)
                some = np.array(sorted((run["start"], run["n"]) for run in some))
                for part in np.split(some, np.flatnonzero(np.diff(some[:, 0] // piece)) + 1):
                    begin = part[0, 0]
                    start, n, *keys = groups(text[begin : part[-1].sum() + length - 1], part[:, 0] - begin, part[:, 1], length)
                    columns = [key.view(np.int64) for key in keys]
                    columns += [np.full(len(n), doc), np.full(len(n), size, np.int32), (start + begin).astype(np.int32), n.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["common", "before", "after", *place_n])

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups that repeat, and the single strings of those that may in part."""
        for rows, same, ends in with_neighbours(batches, ["common", "before", "after"]):
            (core_a, core_b), whole_a, whole_b = same[0], *(np.logical_and.reduce([s[i] for s in same]) for i in (0, 1))
            whole = whole_a | whole_b
            partly = (core_a & ~whole_a) | (core_b & ~whole_b) | ends.any(axis=0)
            known = pa.RecordBatch.from_arrays([pa.nulls(rows.num_rows, pa.int64()), *rows.columns[3:]], names=["string", *place_n])
            yield known.filter(pa.array(whole))
            open_ = rows.filter(pa.array(partly))
            row, string = strings(*(open_.column(i).to_numpy().view(np.uint64) for i in range(3)))
            of = open_.select(["doc", "size"]).take(pa.array(row))
            start = open_.column("start").to_numpy()[row] + _within(open_.column("n").to_numpy())
            columns = [pa.array(string.view(np.int64)), *of.columns, pa.array(start.astype(np.int32)), pa.array(np.ones(len(row), np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["string", *place_n])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings that repeat, and the first and last of the range."""
        for rows, ((before, after),), ends in with_neighbours(batches, ["string"]):
            end = ends.any(axis=0)
            string = pa.array(rows.column(0).to_numpy(), mask=~end)
            columns = [string, *rows.columns[1:], pa.array(before | after)]
            yield pa.RecordBatch.from_arrays(columns, names=["string", *place_n, "repeats"]).filter(pa.array(before | after | end))

    order = ["lead", "content", "doc", "start"]
    place = "doc bigint, size int, start int"
    marked = (
        docs.select("doc", "size", "text")
        .mapInArrow(find, f"lead bigint, content bigint, {place}, n int")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare, f"{place}, n int, whole boolean, partly boolean")
        .checkpoint()
    )
    some = marked.where("partly").groupBy("doc", "size").agg(F.collect_set(F.struct("start", "n")).alias("some"))
    place_kinds = "doc bigint, size int, start int, n int"
    order = ["common", "before", "after", "doc", "start"]
    grouped = (
        packed_texts(docs)
        .join(some, ["doc", "size"])
        .select("doc", "size", "packed", "some")
        .mapInArrow(split, f"common bigint, before bigint, after bigint, {place_kinds}")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare_groups, f"string bigint, {place_kinds}")
        .checkpoint()
    )
    order = ["string", "doc", "start"]
    single = grouped.where("string is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    single = single.mapInArrow(match, f"string bigint, {place_kinds}, repeats boolean").checkpoint()
    # First and last strings of the ranges, two for each, are compared across the ranges.
    ends = single.where("string is not null")
    across = ends.groupBy("string").count().where("count > 1")
    found = [marked.where("whole"), grouped.where("string is null"), single.where("repeats"), ends.join(across, "string", "left_semi")]
    return functools.reduce(DataFrame.union, (part.select(*place_n) for part in found))


def packed_texts(docs: DataFrame) -> DataFrame:
    """The texts compressed, for shuffles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pa.compress(text, "zstd", asbytes=True) for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], names=[*names, "packed"])

    names = [name for name in docs.columns if name != "text"]
    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*names).dtypes)
    return docs.select(*names, "text").mapInArrow(pack, f"{fields}, packed binary")


def _unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def remove_repeats(
    docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", piece: int = PIECE, whole_characters: bool = False
) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Elsewhere is any other place of any text, the same one included; overlaps
    count, and strings never cross texts.  Returns one row per row of ``docs``:
    the key, ``n_bytes``, ``removed`` (start and end of each stretch cut) and
    ``kept`` (the other bytes).  A null text is empty.  Repeated rows count as
    separate texts, so both lose what they share; null keys are kept.  Long
    texts are read ``piece`` strings at a time.  With ``whole_characters``, a
    character that a stretch covers in part stays: as a whole it differs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    if length <= GRAM:
        raise ValueError(f"strings must be longer than {GRAM} bytes")
    body = F.coalesce(docs[f"`{text}`"], F.lit("")).cast("binary")
    own = docs[f"`{key}`"]
    rows = docs.select(F.xxhash64(own.cast("string"), body).alias("doc"), F.octet_length(body).alias("size"), own.alias("key"), body.alias("text"))
    spans = repeated_spans(rows.where(F.col("size") >= length), length, piece)
    spans = spans.groupBy("doc", "size").agg(F.collect_list("start").alias("start"), F.collect_list("n").alias("n"))
    kind = dict(rows.dtypes)["key"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, size, packed, start, n = batch.columns
            removed, kept = [], []
            for own, total, first, many in zip(packed.to_pylist(), size.to_pylist(), start, n):
                data = _unpacked(own, total)
                gone = _joined(first.values.to_numpy(), many.values.to_numpy() + length - 1) if first.is_valid else []
                if whole_characters:
                    gone = [_between_characters(data, *pair) for pair in gone]
                edges = [0, *(edge for pair in gone for edge in pair), total]
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [keys, size.cast(pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                names=["key", "n_bytes", "removed", "kept"],
            )

    joined = packed_texts(rows).join(spans, ["doc", "size"], "left").select("key", "size", "packed", "start", "n")
    found = joined.mapInArrow(cut, f"key {kind}, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary")
    return found.withColumnRenamed("key", key)


def _joined(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Spans that touch or overlap, as one each."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return list(zip(starts[new].tolist(), ends[np.r_[new[1:] - 1, len(ends) - 1]].tolist()))


def _between_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch without the UTF-8 characters that it holds only in part."""
    first = lambda i: i == len(data) or data[i] & 0xC0 != 0x80
    return next(filter(first, range(start, start + 4)), start), next(filter(first, range(end, end - 4, -1)), end)


def cut_documents(docs: DataFrame, length: int = 200, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with repeated strings cut from its texts, and the number of characters renewed.

    Cuts fall between characters.  All rows and columns stay; a text may end up
    empty.
    """
    rest = F.struct(*[docs[f"`{name}`"] for name in docs.columns if name != text])
    cut = remove_repeats(docs.select(rest.alias("row"), docs[f"`{text}`"].alias("text")), length, "row", whole_characters=True)
    found = cut.select("row.*", F.col("kept").cast("string").alias(text))
    if n_chars in docs.columns:
        found = found.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return found.select(*[f"`{name}`" for name in docs.columns])
