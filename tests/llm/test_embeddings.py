import numpy as np

from regionlens.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors():
    """Clusters, equal vectors and vectors that cannot be compared."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    found = [c + 0.25 * rng.standard_normal(16) for c in centres for _ in range(15)]
    found += [centres[0]] * 30 + [centres[1] * 2.0] * 2 + list(rng.standard_normal((100, 16)))
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(found)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1]]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def expected(rows):
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    links = {i: set() for i, _ in rows}
    for (a, x), good in zip(rows, usable):
        for (b, y), fine in zip(rows, usable):
            if good and fine and a != b and len(x) == len(y):
                x_, y_ = np.float64(x), np.float64(y)
                if x_ @ y_ / np.linalg.norm(x_) / np.linalg.norm(y_) >= 0.9:
                    links[a].add(b)
    names = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in names:
                names[at] = i
                todo += links[at]
    return sorted((i, len(links[i]), names[i], names[i] == i) for i in links)


def test_links_match_comparing_all_pairs(spark, monkeypatch):
    rows = vectors()
    frame = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, embeddings.find_near_duplicates(frame).collect())) == expected(rows)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    assert sorted(map(tuple, embeddings.find_near_duplicates(frame).collect())) == expected(rows)


def test_no_rows_and_null_keys(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1)], SCHEMA)
    assert sorted(map(tuple, embeddings.find_near_duplicates(frame).collect()), key=repr) == [
        (4, 0, 4, True),
        (None, 0, None, False),
    ]
    assert embeddings.find_near_duplicates(frame.limit(0)).count() == 0
