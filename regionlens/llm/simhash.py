"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``radius`` differing bits agree on all bytes but
``radius`` at most.  Distinct fingerprints therefore meet in groups that share
the other bytes, which bounds a group's size whatever the data hold.  Inside a
group the differing bits are stored as bit planes of 64 members each; one
fingerprint is compared with 64 others at a time by carry-save counters, and a
plane block is left as soon as all its members are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir
from regionlens.llm.batches import add_text_columns, whole_groups
from regionlens.llm.components import connected_components
from regionlens.llm.identity import identity, one_of_each

SEED = 42
# Comparisons (one fingerprint, one block) held in memory at a time.
AT_ONCE = 1 << 19


def fingerprints(found: list[bytes], shingle: int) -> np.ndarray:
    """64-bit SimHash of each text; zero without words."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    sizes = []
    for text in found:
        words = text.lower().split()
        if len(words) > shingle:
            own = [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))]
        else:
            own = [xxh64_intdigest(b" ".join(words), SEED)] if words else []
        hashes += own
        sizes.append(len(own))
    out, size = np.zeros(len(found), np.uint64), np.array(sizes, np.int64)
    full = size > 0
    if full.any():
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.add.reduceat(bits, (np.cumsum(size) - size)[full], axis=0, dtype=np.int32)
        major = (2 * ones > size[full, None]).astype(np.uint8)
        out[full] = np.packbits(major, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def near_pairs(members: np.ndarray, sizes: np.ndarray, n_bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (first, second) of members of one group within ``radius`` bits.

    ``members`` holds the differing bits of all groups end to end, ``sizes``
    the groups' sizes.
    """
    word, one = np.uint64, np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    within = np.arange(len(members)) - np.repeat(starts, sizes)
    blocks = (sizes + 63) // 64
    first_block = np.cumsum(blocks) - blocks
    heads = np.flatnonzero(within % 64 == 0)
    lane = (within % 64).astype(word)
    planes = [np.bitwise_or.reduceat(((members >> word(b)) & one) << lane, heads) for b in range(n_bits)]
    present = np.bitwise_or.reduceat(one << lane, heads)
    todo = np.repeat(blocks, sizes)  # each member against the blocks of its group
    ends = np.cumsum(todo)
    counter_bits = radius.bit_length()
    begin = 0
    while begin < len(members):
        stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + AT_ONCE, "right")))
        query = np.repeat(np.arange(begin, stop), todo[begin:stop])
        offset = np.arange(len(query)) - np.repeat(ends[begin:stop] - todo[begin:stop] - (ends[begin - 1] if begin else 0), todo[begin:stop])
        block = np.repeat(np.repeat(first_block, sizes)[begin:stop], todo[begin:stop]) + offset
        over = ~present[block]
        # Counters start so high that one bit more than the radius overflows them.
        spare = (1 << counter_bits) - 1 - radius
        counters = [np.full(len(query), ~word(0) if spare >> i & 1 else word(0)) for i in range(counter_bits)]
        for b in range(n_bits):
            carry = planes[b][block] ^ (word(0) - ((members[query] >> word(b)) & one))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if b % 4 == 3:
                near = ~over != 0
                if not near.all():
                    query, block, over = query[near], block[near], over[near]
                    counters = [counter[near] for counter in counters]
        if len(query):
            row, bit = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64))
            a, b = query[row], heads[block[row]] + bit
            yield a[a < b], b[a < b]
        begin = stop


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that links reach."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if (label == before).all():
            return label


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Components of distinct fingerprints (``fingerprint``) linked within ``radius`` bits."""
    if not 1 <= radius <= 3:
        raise ValueError("the radius must be 1, 2 or 3 bits")
    open_bytes = list(combinations(range(8), radius))
    masks = [sum(0xFF << 8 * byte for byte in own) for own in open_bytes]
    signed = [(~mask & 0xFFFFFFFFFFFFFFFF) - (1 << 64 if ~mask >> 63 & 1 else 0) for mask in masks]
    fp = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("open"), fp.bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)])
    spread = distinct.select(F.explode(keys).alias("key"), "fingerprint").select("key.*", "fingerprint")
    shifts = np.array(open_bytes, np.uint64) * np.uint64(8)

    def group_key(batch):
        keys = np.empty(batch.num_rows, [("open", "i4"), ("rest", "i8")])
        keys["open"], keys["rest"] = batch.column(0), batch.column(1)
        return keys

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group_key):
            open_, rest, found = (table.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero(np.r_[True, (open_[1:] != open_[:-1]) | (rest[1:] != rest[:-1])])
            sizes = np.diff(np.r_[starts, len(found)])
            shared = np.repeat(sizes > 1, sizes)
            if not shared.any():
                continue
            open_, found, sizes = open_[shared], found[shared], sizes[sizes > 1]
            bits = found.view(np.uint64)
            members = np.zeros(len(bits), np.uint64)
            for i in range(radius):
                members |= (bits >> shifts[open_, i] & np.uint64(0xFF)) << np.uint64(8 * i)
            label = np.arange(len(found))
            pairs = list(near_pairs(members, sizes, 8 * radius, radius))
            if pairs:
                label = smallest_labels(len(found), *(np.concatenate(side) for side in zip(*pairs)))
            moved = label != np.arange(len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[label[moved]])], names=["node", "other"])

    together = spread.repartition("open", "rest").sortWithinPartitions("open", "rest", "fingerprint")
    return connected_components(together.mapInArrow(link, "node bigint, other bigint"))


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: the key, ``fingerprint`` (16 hex digits), ``component_id``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; shingles are ``shingle`` words long, repeats included.
    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest key that links reach, itself included.
    Texts without words, null ones too, have fingerprint zero and link like any
    other.  Repeated rows stay and share a component; null keys are allowed but
    never name one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text"))
    marked = add_text_columns(
        rows, lambda found: {"fingerprint": fingerprints(found, shingle).view(np.int64)}, "fingerprint bigint"
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    linked = link_fingerprints(distinct.select("fingerprint"), radius)
    linked = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    names = linked.join(firsts, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(names, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key.

    Columns are unchanged.  Null keys count as smallest, and rows that repeat
    one key are told apart by their content; of rows equal in every column
    one stays.
    """
    marked = docs.select(identity(docs, key).alias("own"), docs[f"`{text}`"].alias("text"))
    found = find_near_duplicates(marked, shingle, radius, "own", "text")
    first = found.where(F.col("own") == F.col("component_id")).groupBy("own").count().checkpoint()
    kept = docs.join(first, identity(docs, key) == first["own"], "left_semi")
    return one_of_each(kept, key, first.where("count > 1").select("own"))
