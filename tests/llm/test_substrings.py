import random
from collections import Counter

import numpy as np
import pytest

from regionlens.llm import substrings
from tests.llm.rows import SCHEMA, documents


def cut(texts, length):
    """Kept bytes and number of stretches cut, by counting every string."""
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        stretches = sum(gone[i] and not gone[i - 1] for i in range(len(text)))
        yield len(text), stretches, bytes(b for b, g in zip(text, gone) if not g)


def passages():
    """Passages that overlap, stand at the edges of texts, nest and repeat in one text."""
    rng = random.Random(9)
    pool = ["".join(rng.choices("abcdefgh ", k=900)) for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            own = rng.choice(pool)
            a = rng.randrange(0, 700)
            parts += [own[a : a + rng.choice([150, 199, 200, 201, 260, 500])], "".join(rng.choices("xyzé ", k=rng.randrange(90)))]
        texts.append("".join(parts))
    return texts + ["z" * 199, "q" * 200, "q" * 201, "ab" * 300, pool[0]]


@pytest.mark.parametrize("piece", [1 << 20, 300])
def test_cuts_match_counting_every_string(spark, piece):
    rows = documents() + [(1000 + i, t, "", "", 0, "", "") for i, t in enumerate(passages())]
    found = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6), piece=piece).collect()
    expected = cut([(r[1] or "").encode() for r in rows], 200)
    got = sorted(((r.doc_id, (r.n_bytes, len(r.removed), bytes(r.kept))) for r in found), key=repr)
    assert got == sorted(((r[0], own) for r, own in zip(rows, expected)), key=repr)


def test_least_of_neighbours():
    values = np.random.default_rng(1).integers(0, 50, 100).astype(np.uint64)
    for width in (1, 7, 100):
        assert substrings.sliding_least(values, width).tolist() == [min(values[i : i + width]) for i in range(101 - width)]


def test_no_rows(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
