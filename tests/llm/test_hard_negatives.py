import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionlens.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank string"


def vectors(n=700, width=19):
    """Made-up vectors around a few centres, with ties, odd rows and vectors that cannot be scored."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, [rng.choice([0.0, 0.5]) + c for c in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[i][1], rows[i][2]) for i in range(50)]
    rows += [(7, rows[7][1], rows[7][2]), (-100, [1.0], 1), (-200, [], 2), (-300, [-x for x in centres[0]], 9)]
    rows += [(-400, None, 1), (-500, [math.nan] * width, 1), (-600, [math.inf], 1), (-700, [None, 1.0], 1), (-800, [1.0], None), (None, [1.0], 1)]
    return [(*row, "clash", None) for row in rows]


def by_hand(rows):
    kept = {}
    for key, x, label, *_ in rows:
        if None not in (key, x, label) and all(v is not None and math.isfinite(v) for v in x):
            kept[key] = (label, [math.floor(float(np.float32(v)) * 256) for v in x])
    for anchor, (label, x) in kept.items():
        if anchor % 100:
            continue
        score = {key: sum(a * b for a, b in zip(x, y)) for key, (_, y) in kept.items() if key != anchor}
        order = sorted(score, key=lambda key: (-score[key], key))
        for positive in [key for key in order if kept[key][0] == label][:5]:
            p = score[positive]
            fit = [key for key in order if kept[key][0] != label and 80 * p <= 100 * score[key] <= 100 * p]
            yield from ((anchor, positive, rank + 1, key, p, score[key]) for rank, key in enumerate(fit[:5]))


def test_negatives_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    rows = vectors()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    expected = list(by_hand(rows))
    assert len(expected) > 50
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("number, most", [(np.int32, 300), (np.int64, 2**24)])
def test_scores_are_inner_products(number, most):
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(-most, most, (70, 13)), rng.integers(-most, most, (5000, 13))
    planes = hard_negatives.bit_planes(rows, most.bit_length() + 1)
    assert (hard_negatives.scores(anchors.astype(number), planes) == anchors @ rows.T).all()


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 100 == 0).count() == 0
