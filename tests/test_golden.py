"""Hand-derived answers for sessions, geography, channels and rollups."""

import pytest
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.functions import channels
from regionlens.operators import events as event_ops
from regionlens.operators import rollups, sessions
from regionlens.operators.regions import join_region_map
from regionlens.sources.lookup import RepeatedLookupKey
from tests import fixtures as fx
from tests.helpers import assert_same_rows


def test_golden_geo_daily(spark):
    classified = rollups.classify(fx.events_frame(spark, fx.golden_events()), fx.lookup_frame(spark))
    assert_same_rows(rollups.geo_daily(classified).collect(), fx.GOLDEN_GEO_DAILY, "geo_daily")


def test_golden_geo_channel_daily(spark):
    classified = rollups.classify(fx.events_frame(spark, fx.golden_events()), fx.lookup_frame(spark))
    assert_same_rows(rollups.geo_channel_daily(classified).collect(), fx.GOLDEN_CHANNEL_DAILY, "geo_channel_daily")


def test_channel_cases(spark):
    rows = [((s, m, g), rule, label) for s, m, g, rule, label in fx.TRAFFIC_CASES]
    df = spark.createDataFrame(rows, f"ts struct<src:string,med:string,gclid:string>, rule int, label string")
    out = df.select(channels.channel_rule("ts").alias("got_rule"), channels.channel("ts").alias("got"), "rule", "label")
    for r in out.collect():
        assert (r["got_rule"], r["got"]) == (r["rule"], r["label"])


def test_channel_of_separate_columns(spark):
    df = spark.createDataFrame([(s, m, g, label) for s, m, g, _, label in fx.TRAFFIC_CASES],
                               "src string, med string, gclid string, label string")
    out = df.select(channels.channel_of(F.col("src"), F.col("med"), F.col("gclid")).alias("got"), "label").collect()
    assert all(r["got"] == r["label"] for r in out)


def test_no_touch_is_direct(spark):
    df = spark.createDataFrame([(None,)], "ts struct<src:string,med:string,gclid:string>")
    assert df.select(channels.channel("ts")).first()[0] == "Direct"


def test_geography_cases(spark):
    rows = [(fx.D1, f"s{i}", c, r, city) for i, (c, r, city, _) in enumerate(fx.GEO_CASES)]
    sessions_df = spark.createDataFrame(rows, "dt date, session_id string, country string, region string, city string")
    labelled = join_region_map(sessions_df, fx.lookup_frame(spark)).collect()
    got = {r["session_id"]: r["tv_region"] for r in labelled}
    assert len(labelled) == len(rows)
    for i, (_, _, _, expected) in enumerate(fx.GEO_CASES):
        assert got[f"s{i}"] == expected


def test_lookup_city_quotes_are_removed(spark):
    rows = fx.test_lookup_rows()
    rows[5] = ("England", 'King"s Lynn', "East", 51.0, 0.4)
    sessions_df = spark.createDataFrame([(fx.D1, "s", fx.UK, "England", "Kings Lynn")],
                                        "dt date, session_id string, country string, region string, city string")
    assert join_region_map(sessions_df, fx.lookup_frame(spark, rows)).first()["tv_region"] == "East"


def test_repeated_lookup_key_fails(spark):
    rows = fx.test_lookup_rows() + [("England", "London", "Midlands", 1.0, 1.0)]
    with pytest.raises(RepeatedLookupKey):
        rollups.classify(fx.events_frame(spark, fx.golden_events()), fx.lookup_frame(spark, rows))


def test_repeated_session_parameter_fails(spark):
    row = fx.event(fx.D1, 1, "a", 1, extra_params=[("ga_session_id", (None, 2))])
    flat = event_ops.flatten_events(fx.events_frame(spark, [row]))
    with pytest.raises(Exception, match="more than once"):
        flat.collect()
    first = event_ops.flatten_events(fx.events_frame(spark, [row]), on_repeat="first").first()
    assert first["sid"] == 1


def test_tied_touch_breaks_on_text_with_null_first(spark):
    rows = [
        fx.event(fx.D1, 5, "u", 1, touch=("zeta", "cpc", None)),
        fx.event(fx.D1, 5, "u", 1, touch=("alpha", None, None)),
        fx.event(fx.D1, 5, "u", 1, touch=(None, "email", None)),
        fx.event(fx.D1, 9, "u", 1, touch=(None, None, "early?")),
    ]
    touch = sessions.first_touch(event_ops.flatten_events(fx.events_frame(spark, rows))).first()["ts"]
    assert (touch["src"], touch["med"], touch["gclid"]) == (None, "email", None)


def test_null_and_empty_parameters_and_geo(spark):
    rows = [
        fx.event(fx.D1, 1, "u", 1, geo=None),
        fx.event(fx.D1, 2, "u", 1, geo=(fx.UK, "England", "Leeds")),
        ("20240401", 3_000_000, "purchase", "u", None, None, (5.0,), None, "20240401"),
        ("20240401", 4_000_000, "purchase", "u", [], None, (6.0,), None, "20240401"),
    ]
    out = sessions.sessionize(event_ops.flatten_events(fx.events_frame(spark, rows))).collect()
    assert len(out) == 1
    assert (out[0]["country"], out[0]["city"], out[0]["transactions"]) == (fx.UK, "Leeds", 0)


def test_empty_input(spark):
    empty = spark.createDataFrame([], schemas.WEB_EVENTS)
    assert rollups.geo_daily(rollups.classify(empty, fx.lookup_frame(spark))).count() == 0


def test_engaged_text_prefers_string_slot(spark):
    rows = [
        fx.event(fx.D1, 1, "u", 1, engaged=("si", "0", 1)),
        fx.event(fx.D1, 2, "u", 1, engaged=("i", 1)),
        fx.event(fx.D1, 3, "u", 1, engaged=("s", "true")),
        fx.event(fx.D1, 4, "u", 1, engaged=("s", "01")),
    ]
    out = event_ops.engaged_text_frame(fx.events_frame(spark, rows)).orderBy("event_timestamp").collect()
    assert [(r["engaged_text"], r["is_engaged"]) for r in out] == [("0", 0), ("1", 1), ("true", 0), ("01", 0)]


def test_midnight_session_splits(spark):
    rows = [
        fx.event(fx.D1, 1, "u", 7, touch=("google", "organic", None)),
        fx.event(fx.D2, 2, "u", 7),
    ]
    classified = rollups.classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))
    got = sorted((r["dt"], r["channel"]) for r in classified.collect())
    assert got == [(fx.D1, "Organic Search"), (fx.D2, "Direct")]


def test_row_order_does_not_matter(spark):
    rows = fx.golden_events()
    a = rollups.geo_daily(rollups.classify(fx.events_frame(spark, rows), fx.lookup_frame(spark)))
    b = rollups.geo_daily(rollups.classify(fx.events_frame(spark, rows[::-1]).repartition(3), fx.lookup_frame(spark)))
    assert_same_rows(a.collect(), b.collect(), "order")


def test_drop_sessionless_needs_an_integer_session_id(spark):
    rows = [
        fx.event(fx.D1, 1, "u", 1, "purchase", revenue=1.0),
        fx.event(fx.D1, 2, "u", None, "purchase", revenue=2.0, extra_params=[("ga_session_id", ("5", None))]),
        fx.event(fx.D1, 3, "u", None, "purchase", revenue=3.0),
        ("20240401", 4_000_000, "purchase", "u", None, None, (4.0,), None, "20240401"),
    ]
    kept = event_ops.drop_sessionless(fx.events_frame(spark, rows)).collect()
    assert [r["event_timestamp"] for r in kept] == [1_000_000]


def test_city_reach_of_anonymous_only_city_is_zero(spark):
    from regionlens.operators import reach

    rows = [
        fx.event(fx.D1, 1, None, 3, geo=(fx.UK, "England", "Leeds")),
        fx.event(fx.D1, 2, "u1", 4, geo=(fx.UK, "England", "Durham")),
        fx.event(fx.D1, 3, "u2", 4, geo=(fx.UK, "England", "Durham")),
        fx.event(fx.D2, 4, "u1", 5, geo=(fx.UK, "England", "Durham")),
    ]
    classified = rollups.classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))
    got = {r["city"]: r["users_approx"] for r in reach.approx_city_users(classified).collect()}
    assert got == {"Leeds": 0, "Durham": 2}
