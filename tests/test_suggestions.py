"""Suggestions for made-up misspelt places against comparing all pairs."""

import random

from regionlens import schemas
from regionlens.operators import suggestions

CITIES = ["Ely", "Leeds", "Leek", "Bath", "Llanfôr", "King's Lynn", "St Ives", "Ayr", "A"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    names = {"(not set)", "", " LEEDS ", "leed", "Llanfor", "Elyx", "é", *CITIES}
    for _ in range(150):
        name = list(rng.choice(CITIES))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", " "])
        names.add("".join(name))
    lookup = [("England", city, f"tv {n}", 1.0, 1.0) for n, city in enumerate(CITIES)] + [("Wales", "Leeds", "tv", 1.0, 1.0)]
    places = [(region, name, len(name), 0.5) for name in names for region in ("England", "Scotland")]
    frame = spark.createDataFrame(places, "region string, city string, sessions bigint, revenue double")
    plain = lambda name: name.lower().strip(" ")
    for limit in (1, 2):
        expected = set()
        for place in places:
            near = {row: distance(plain(place[1]), plain(row[1])) for row in lookup}
            least = min(near.values())
            if place[1] != "(not set)" and least <= limit:
                expected |= {(*place, *row[:3], least) for row, apart in near.items() if apart == least}
        found = suggestions.lookup_suggestions(frame, spark.createDataFrame(lookup, schemas.REGION_MAP), limit).collect()
        assert len(found) == len(expected) and {tuple(row) for row in found} == expected
