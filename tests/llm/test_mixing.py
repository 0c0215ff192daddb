from collections import defaultdict

import pytest

from regionlens.llm import mixing
from tests.llm.rows import SCHEMA, documents


def targets(sizes, weights=(5, 2, 1), share=1.5):
    """Reshare what full sources leave, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            return found | {s: weight[s] * level for s in free}
        found |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return found


def test_mix_reaches_its_targets(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.plan_mix(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[3]] += len((r[1] or "").encode().split())
    expected = targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = mixing.plan_mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, found), key=repr)


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id bigint, text string, source string")
    assert [(r.taken, r.target) for r in mixing.plan_mix(docs).collect()] == [(0, 0.0)] * 2
    assert mixing.plan_mix(docs.limit(0)).count() == 0
