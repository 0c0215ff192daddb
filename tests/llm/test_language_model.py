import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regionlens.llm import language_model
from tests.llm.rows import SCHEMA, documents


def spoken(text):
    return [*(text or "").encode().lower().split(), "end"]


def expected(rows, held):
    """The same model from dictionaries, token by token."""
    triples, words = Counter(), Counter()
    for row in rows:
        if not held(row):
            own = spoken(row[1])
            words.update(own)
            triples.update(zip(["start", "start", *own], ["start", *own], own))
    pairs, after = Counter((h, w) for _, h, w in triples), defaultdict(list)
    before = Counter(w for _, w in pairs)
    for found in (triples, pairs):
        for (*h, _), n in found.items():
            after[tuple(h)].append(n)
    take = [language_model.discounts([sum(n == k for n in c.values()) for k in range(1, 5)]) for c in (triples, before, pairs)]
    total = sum(before.values())
    spare = sum(take[1][min(n, 3)] for n in before.values()) / total

    def alone(w):
        return max(before[w] - take[1][min(before[w], 3)], 0) / total + spare / (len(words) + 1)

    def chance(h, w):
        if not h:
            return alone(w)
        if h not in after:
            return chance(h[1:], w)
        counts, off = (triples, take[0]) if len(h) == 2 else (pairs, take[2])
        n, seen = counts[*h, w], sum(after[h])
        return max(n - off[min(n, 3)], 0) / seen + sum(off[min(k, 3)] for k in after[h]) / seen * chance(h[1:], w)

    everything = [*words, "never seen"]
    for h in (("start", "start"), ("nothing", "nothing"), ("nothing", next(iter(words))), next(iter(triples))[1:]):  # a distribution
        assert math.isclose(sum(chance(h, w) for w in everything), 1)
    for row in rows:
        own = spoken(row[1])
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in own)
        score = sum(math.log10(chance(tuple(h), w)) for *h, w in zip(["start", "start", *own], ["start", *own], own))
        yield row[0], held(row), len(own), sum(w in words for w in own), words.total(), base, score


@pytest.mark.parametrize("shard_bytes", [8 << 20, 5_000])
def test_scores_match_a_model_of_dictionaries(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = language_model.score_documents(docs, F.col("doc_id") % 7 == 2).collect()
    wanted = expected(rows, lambda row: row[0] is not None and row[0] % 7 == 2)
    for got, want in zip(sorted(map(tuple, found), key=repr), sorted(wanted, key=repr), strict=True):
        assert got[:5] == want[:5] and got[5:] == pytest.approx(want[5:], rel=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id bigint, text string, score string")
    assert tuple(language_model.score_documents(docs, F.lit(True)).first()) == (1, True, 3, 0, 0, 0.0, 0.0)
    assert language_model.score_documents(docs.limit(0), F.lit(False)).count() == 0
