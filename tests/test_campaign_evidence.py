"""Placebo tests against a plain loop over all start days, on made-up rollups and flights."""

import datetime as _dt
import itertools
import random

import numpy as np
import pytest

from regionlens import schemas
from regionlens.context import fresh_database
from regionlens.operators import campaign_evidence
from regionlens.plans import jobs
from tests.helpers import assert_same_rows

GEO = (
    "date date, country string, region string, city string, tv_region string, sessions bigint, users bigint, "
    "new_users bigint, engaged_sessions bigint, transactions bigint, revenue double"
)
DAY = _dt.timedelta(days=1)
FIRST = _dt.date(2025, 1, 1)


def rollup(days=90, regions=("A", "B", "C", "D"), gaps=(), seed=1):
    rng = random.Random(seed)
    return [
        (FIRST + n * DAY, "United Kingdom", "England", f"{region}{part}", region, rng.randrange(50), 1, 1, 1, 1, rng.randrange(9999) / 100)
        for n in range(days) if n not in gaps for region in regions for part in range(2)
    ]


def flights():
    day = lambda n: FIRST + n * DAY
    return [
        ("tv", day(40), day(46), ["A"], ["B", "C"], 14, None),
        ("tv", day(40), day(46), ["A"], ["B", "C"], 14, None),
        ("tv", day(60), day(60), ["A", "A"], ["B"], None, 3),
        ("early", day(-3), day(2), ["B"], ["C"], 7, 7),
        ("gone", day(-30), day(-20), ["B"], ["C"], 7, 7),
        ("unknown", day(20), day(22), ["nowhere"], ["elsewhere"], 5, 7),
        ("no base", day(20), day(22), ["A"], ["B"], 0, 7),
        ("long", day(1), day(80), ["D"], ["C"], 40, 7),
        ("both", day(10), day(12), ["A"], ["A"], 5, 7),
    ]


def by_hand(rows, planned, column):
    history = sorted({row[0] for row in rows})
    lo, hi = history[0], history[-1]
    usable = {
        (name, start, end, tuple(test), tuple(control), 28 if base is None else base, 7 if after is None else after)
        for name, start, end, test, control, base, after in planned if end >= start and test and control and not {*test} & {*control}
    }
    busy = {start + n * DAY for _, start, end, *_ in usable for n in range((end - start).days + 1)}
    for name, start, end, test, control, base, _ in usable:
        length = (end - start).days + 1

        def uplift(at):
            total = lambda regions, a, n: sum(row[column] for row in rows if row[4] in regions and a <= row[0] < a + n * DAY)
            (t1, c1), (t0, c0) = [[total(x, a, n) for x in (test, control)] for a, n in ((at, length), (at - base * DAY, base))]
            expected = c1 * t0 / c0 if c0 else 0
            return round(100 * (t1 - expected) / expected, 6) if expected else None

        moved = []
        at = lo
        while at <= hi:
            inside = at - base * DAY >= lo and at + (length - 1) * DAY <= hi
            if inside and not any(at + n * DAY in busy for n in range(length)) and (found := uplift(at)) is not None:
                moved.append(found)
            at += DAY
        own = uplift(start)
        large = None if own is None else sum(abs(x) >= abs(own) for x in moved)
        yield name, start, end, own, len(moved), large, None if own is None else (1 + large) / (1 + len(moved))


def test_placebos_equal_a_loop_over_all_start_days(spark):
    planned = [flight for flight in flights() if flight[0] != "long"]
    rows = rollup(gaps=(0, 1, 33, 34))
    geo = spark.createDataFrame(rows, GEO)
    for metric, column in (("sessions", 5), ("revenue", 10)):
        found = campaign_evidence.placebo_test(geo, spark.createDataFrame(planned, schemas.FLIGHTS), metric).collect()
        expected = list(by_hand(rows, planned, column))
        assert max(row[4] for row in expected) > 30
        assert_same_rows(found, expected, metric)


def test_a_flight_on_air_all_the_time_leaves_no_placebo(spark):
    geo = spark.createDataFrame(rollup(), GEO)
    found = campaign_evidence.placebo_test(geo, spark.createDataFrame(flights(), schemas.FLIGHTS), "sessions").collect()
    assert {row.placebos for row in found if row.flight_id == "long"} == {0}
    assert {row.p_value for row in found if row.flight_id == "long"} == {1.0}


def test_no_history(spark):
    found = campaign_evidence.placebo_test(
        spark.createDataFrame([], GEO), spark.createDataFrame(flights()[:1], schemas.FLIGHTS), "sessions"
    ).collect()
    assert [tuple(row)[3:] for row in found] == [(None, 0, None, None)]


@pytest.mark.parametrize("days, regions, copies", [(30, 4, 0), (3, 5, 0), (20, 3, 2), (1, 4, 0), (6, 5, 1)])
def test_mix_equals_trying_every_set_of_regions(days, regions, copies):
    rng = np.random.default_rng(days)
    for _ in range(20):
        controls = rng.integers(0, 50, (days, regions)).astype(float)
        controls = np.hstack([controls, controls[:, :copies]])
        test = controls @ rng.choice([0, 0, 0.5, 2], regions + copies) + rng.integers(-20, 20, days)
        tried = []
        for n in range(regions + copies + 1):
            for used in map(list, itertools.combinations(range(regions + copies), n)):
                weights = np.zeros(regions + copies)
                weights[used] = np.linalg.pinv(controls[:, used]) @ test if used else []
                if (weights >= -1e-9).all():
                    tried.append((round(((controls @ weights - test) ** 2).sum(), 5), (weights**2).sum(), list(weights)))
        assert np.allclose(campaign_evidence.mix_weights(controls, test), min(tried)[2], atol=1e-5)


def test_weighted_controls_find_a_known_mix(spark):
    rows = []
    for n in range(80):
        a, b, c = (n * 7 % 31, n * 5 % 23 + 3, n * 3 % 17)
        lift = 10 if 60 <= n < 70 else 0
        for region, value in (("A", a), ("B", b), ("C", c), ("T", 2 * a + b + lift), ("UK - Other", 9), ("Non-UK", 9)):
            rows.append((FIRST + n * DAY, "United Kingdom", "England", "x", region, value, 0, 0, 0, 0, 0.0))
    day = lambda n: FIRST + n * DAY
    planned = [
        ("known", day(60), day(69), ["T"], ["C"], None, None),
        ("beside", day(69), day(71), ["C"], ["A"], None, None),  # on air with it, so neither can use the other's region
        ("first", day(0), day(1), ["T"], ["A"], None, None),
        ("gone", day(-9), day(-8), ["T"], ["A"], None, None),
        ("all", day(20), day(20), ["T", "A", "B", "C"], ["D"], None, None),
    ]
    geo, db = spark.createDataFrame(rows, GEO), fresh_database(spark, "weights")
    report = jobs.weighted_control_uplift(geo, spark.createDataFrame(planned, schemas.FLIGHTS), "sessions", db)
    found = {row.flight_id: row for row in report.collect()}
    known = found["known"]
    assert (known.fit_days, known.controls) == (57, 2)
    assert known.incremental == pytest.approx(100) and known.uplift_pct == pytest.approx(100 * 100 / (known.actual - 100))
    weights = {(row.flight_id, row.tv_region): row.weight for row in spark.table(f"{db}.control_weights").collect()}
    assert [weights["known", region] for region in "AB"] == pytest.approx([2, 1])
    assert found["beside"].controls == 2
    assert tuple(found["first"])[3:5] == (0, 3) and found["first"].actual > 0 and found["first"].expected is None
    assert tuple(found["gone"])[3:] == (0, 3, 0.0, None, None, None)
    assert (found["all"].controls, found["all"].expected) == (0, None)
