"""Small made-up inputs whose expected rows were worked out by hand."""

import datetime as _dt

import pytest

from regionlens import schemas
from regionlens.operators import campaigns, channel_reports, reach, reports, rollups, sessions
from regionlens.operators import events as event_ops
from regionlens.sources import tables
from tests import fixtures as fx
from tests.helpers import assert_same_rows

D1, D2 = fx.D1, fx.D2


@pytest.fixture(scope="module")
def events(spark):
    return fx.events_frame(spark, fx.golden_events())


@pytest.fixture(scope="module")
def classified(spark, events):
    return rollups.classify(events, fx.lookup_frame(spark))


@pytest.fixture(scope="module")
def geo(spark):
    return spark.createDataFrame(
        fx.GOLDEN_GEO_DAILY, "date date, country string, region string, city string, tv_region string, sessions bigint, "
        "users bigint, new_users bigint, engaged_sessions bigint, transactions bigint, revenue double")


def test_uk_kpis(geo):
    assert_same_rows(reports.uk_kpis(geo, D1, D2).collect(), [(4, 3, 1, 3, 4, 18.75, 0.75, 1.0, 4.6875)])
    assert_same_rows(reports.uk_kpis(geo, "2030-01-01", "2030-01-02").collect(), [(0, 0, 0, 0, 0, 0.0, None, None, None)])


def test_region_metrics(geo):
    assert_same_rows(reports.region_metrics(geo, D1, D1).collect(), [
        ("London", 2, 1, 1, 2, 1, 10.5, 1.0, 0.5, 10.5), ("Wales", 0, 0, 0, 1, 2, 3.0, None, None, 1.5),
        ("UK - Other", 1, 1, 0, 0, 0, 0.0, 0.0, 0.0, None), ("Non-UK", 1, 1, 0, 0, 0, 0.0, 0.0, 0.0, None),
    ])


def test_region_league(spark, geo):
    homes = spark.createDataFrame([("London", 3000), ("Wales", 1500), ("Unknown", 7)], schemas.HOUSEHOLDS)
    # London 15.75 and Wales 3.00 over 4,500 homes: 18.75 / 4.5 a thousand is 100.
    base = 18.75 / 4.5
    assert_same_rows(reports.region_league(geo, homes, D1, D2).collect(), [
        ("London", 3, 2, 15.75, 3000, 5.25, 525 / base, 0.84, 1), ("Wales", 0, 2, 3.0, 1500, 2.0, 200 / base, 0.16, 2),
        ("UK - Other", 1, 0, 0.0, None, None, None, 0.0, 3),
    ])


def test_map_points_and_store_markers(spark, geo):
    points = reports.map_points(geo, fx.lookup_frame(spark), "sessions", D1, D2)
    london, bangor = ("England", "London", "London", 50.0, 0.0, 3.0), ("Wales", "Bangor", "Wales", 52.0, -2.0, 0.0)
    assert_same_rows(points.collect(), [london, bangor])
    shops = spark.createDataFrame([("Shop", 51.5, -0.1), ("Planned", None, None)], schemas.STORES)
    assert_same_rows(reports.store_markers(points, shops).collect(), [
        ("city", None, *london), ("city", None, *bangor), ("store", "Shop", None, None, None, 51.5, -0.1, None)])


def test_store_catchments(spark, geo):
    shops = spark.createDataFrame(
        [("B", 52.0, -2.0), ("C", 52.0, -2.0), ("A", 51.0, 0.0), ("A", 51.0, 0.0), ("Planned", None, None)], schemas.STORES)
    degree = 6371 * 3.141592653589793 / 180
    assert_same_rows(reports.store_catchments(geo, fx.lookup_frame(spark), shops, D1, D2).collect(), [
        ("A", 51.0, 0.0, 1, 3, 2, 15.75, degree), ("B", 52.0, -2.0, 1, 0, 2, 3.0, None), ("C", 52.0, -2.0, 0, 0, 0, 0.0, None)])
    assert reports.store_catchments(geo, fx.lookup_frame(spark), shops.limit(0), D1, D2).count() == 0


def test_channel_mix(spark):
    rows = [(D1, "London", "Email", 1), (D2, "London", "Email", 2), (D1, "London", "Direct", 1), (D1, "Wales", "Direct", 0),
            (D1 + _dt.timedelta(days=7), "London", "Email", 5)]
    frame = spark.createDataFrame(rows, "date date, tv_region string, channel string, sessions bigint")
    assert_same_rows(channel_reports.channel_mix(frame, "sessions", D1, D1 + _dt.timedelta(days=7)).collect(), [
        (D1, "London", "Email", 3.0, 0.75), (D1, "London", "Direct", 1.0, 0.25), (D1, "Wales", "Direct", 0.0, None),
        (D1 + _dt.timedelta(days=7), "London", "Email", 5.0, 1.0)])


def test_credited_channel_revenue(spark):
    day = [_dt.date(2025, 1, 1) + _dt.timedelta(days=i) for i in range(101)]
    rows = [
        (day[0], "u", 1, "Email", 0, 0.0),
        (day[10], "u", 2, "Direct", 1, 10.0),          # to Email
        (day[20], "u", 9, "Direct", 1, 1.0),           # to Email: session 10 came later that day
        (day[20], "u", 10, "Organic Search", 0, 0.0),
        (day[20], "u", 11, "Direct", 1, 2.0),          # to Organic Search
        (day[0], "v", 1, "Email", 0, 0.0),
        (day[100], "v", 2, "Direct", 1, 4.0),          # too late
        (day[10], None, None, "Direct", 1, 3.0),
        (day[10], "w", 1, "Email", 1, 5.0),
        (day[2], "w", 2, "Email", 1, 99.0),            # before the period
    ]
    frame = spark.createDataFrame(
        [(d, f"{u}-{n}" if u else None, u, "R", c, t, r) for d, u, n, c, t, r in rows],
        "dt date, session_id string, user_pseudo_id string, tv_region string, channel string, transactions bigint, revenue double")
    assert_same_rows(channel_reports.credited_channel_revenue(frame, day[5], day[100], 90).collect(), [
        ("R", "Email", 3, 16.0, 1, 5.0), ("R", "Organic Search", 1, 2.0, 0, 0.0), ("R", "Direct", 2, 7.0, 5, 20.0)])


def test_control_region_match(spark):
    monday = _dt.date(2025, 1, 6)
    weeks = {"A": [1, 2, 3], "B": [2, 4, 6], "C": [5, 5, 5], "Non-UK": [1, 2, 3], "UK - Other": [1, 2, 3]}
    rows = [(monday + _dt.timedelta(days=7 * i + 2), region, n) for region, own in weeks.items() for i, n in enumerate(own)]
    rows.append((monday + _dt.timedelta(days=21), "A", 1000))  # in a week cut by the period's end
    frame = spark.createDataFrame(rows, "date date, tv_region string, sessions bigint")
    assert_same_rows(campaigns.control_region_match(frame, "sessions", monday, monday + _dt.timedelta(days=22)).collect(), [
        ("A", "B", 1.0, 2.0, 1), ("A", "C", None, 2.5, 2), ("B", "A", 1.0, 0.5, 1), ("B", "C", None, 1.25, 2),
        ("C", "A", None, 0.4, 1), ("C", "B", None, 0.8, 2)])


def test_exact_period_users(classified):
    expected = [("London", 1, 3, 2), ("Wales", 0, 0, 0), ("UK - Other", 1, 1, 1), ("Non-UK", 1, 1, 1), ("UK", 2, 4, 3)]
    for daily in (rollups.geo_daily(classified), rollups.geo_daily_users(classified)):
        assert_same_rows(reach.exact_period_users(classified, daily, D1, D2).collect(), expected)


def test_append_rows_goes_by_position(spark):
    from regionlens.context import fresh_database

    name = f"{fresh_database(spark, 'append')}.pairs"
    tables.replace_partitioned_table(spark.createDataFrame([(D1, "a", "b")], "date date, x string, y string"), name, ["x"])
    swapped = spark.createDataFrame([(D2, "first", "second")], "date date, y string, x string")
    got = tables.append_rows(swapped, name, ["date", "x", "y"]).collect()
    assert_same_rows(got, [(D1, "a", "b"), (D2, "first", "second")])


def test_first_touch_of_unlike_events(spark):
    touched = [
        fx.event(D1, 5, "u", 1, touch=("b", "m", None)),
        fx.event(D1, 3, "u", 1, touch=("c", "m", None), geo=(fx.UK, "Wales", "Bangor")),
        fx.event(D1, 3, "u", 1, touch=("a", None, "g")),
        fx.event(D1, 1, "u", 1),
        # Events without a device id are one session, whatever their session id.
        fx.event(D1, 9, None, 1, touch=("x", None, None)),
        fx.event(D1, 8, None, 2, touch=("y", None, None)),
    ]
    flat = event_ops.flatten_events(fx.events_frame(spark, touched))
    expected = [(None, "y", None, None), ("u-1", "a", None, "g")]
    for found in (sessions.sessionize(flat), sessions.first_touch(flat)):
        assert_same_rows(found.select("session_id", "ts.src", "ts.med", "ts.gclid").collect(), expected)
