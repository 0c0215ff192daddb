import random

import numpy as np
from xxhash import xxh64_intdigest

from regionlens.llm import simhash
from tests.llm.rows import SCHEMA, documents


def fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    parts = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or [words] * bool(words)
    hashes = [xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """Smallest index reachable over links, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b in range(len(values)):
                if (values[a] ^ values[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents_match_comparing_all_pairs(spark):
    rows = documents()
    found = simhash.find_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [fingerprint(r[1]) for r in rows]
    label = components(prints, 2)
    names = {}
    for row, own in zip(rows, label):
        if row[0] is not None:
            names[own] = min(names.get(own, row[0]), row[0])
    expected = [(r[0], f"{p:016x}", names.get(own)) for r, p, own in zip(rows, prints, label)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_chains_and_crowds_of_fingerprints(spark):
    rng = random.Random(3)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(6):  # chains of small steps, and crowds around one centre
        at = centre = rng.getrandbits(64)
        for _ in range(40):
            at ^= 1 << rng.randrange(64)
            values |= {at, centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64), rng.getrandbits(64)}
    values = sorted(values, key=lambda v: v - (v >> 63 << 64))
    signed = [v - (v >> 63 << 64) for v in values]
    for radius in (1, 2, 3):
        linked = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), radius)
        got = {r.node: r.component for r in linked.collect()}
        assert [got.get(v, v) for v in signed] == [signed[i] for i in components(values, radius)]


def test_pairs_across_plane_blocks():
    members = np.arange(300, dtype=np.uint64)
    pairs = {p for a, b in simhash.near_pairs(members, np.array([200, 100]), 16, 2) for p in zip(a.tolist(), b.tolist())}
    groups = (range(200), range(200, 300))
    assert pairs == {(a, b) for g in groups for a in g for b in g if a < b and (a ^ b).bit_count() <= 2}


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    label = components([fingerprint(r[1]) for r in rows], 2)
    firsts = {own: min((r[0] is not None, r[0] or 0) for r, other in zip(rows, label) if other == own) for own in set(label)}
    assert sorted((i is not None, i or 0) for i in ids) == sorted(firsts.values())
    assert ids.count(None) == ids.count(13) == 1  # null and repeated keys
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_equal_rows_leave_one(spark):
    docs = spark.createDataFrame([documents()[0]] * 3 + [documents()[12]] * 2, SCHEMA)
    assert sorted(repr(r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()) == ["0", "None"]
