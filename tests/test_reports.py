"""Report and campaign edge cases on small made-up rollups."""

import datetime as _dt

import pytest

from regionlens import schemas
from regionlens.operators import campaigns, channel_reports, reach, reports

DAY = _dt.date(2024, 3, 1)


def _geo(spark, rows):
    """Made-up rollup rows: (date, region, city, tv_region, sessions, transactions, revenue)."""
    full = [(d, "United Kingdom", r, c, t, s, s, 0, s, x, v) for d, r, c, t, s, x, v in rows]
    return spark.createDataFrame(full, "date date, country string, region string, city string, tv_region string, "
                                       "sessions bigint, users bigint, new_users bigint, engaged_sessions bigint, "
                                       "transactions bigint, revenue double")


def test_city_table_search_sort_and_limit(spark):
    geo = _geo(spark, [
        (DAY, "England", "Ashby", "A", 5, 1, 10.0),
        (DAY, "England", "ASHFORD", "A", 5, 0, 0.0),
        (DAY, "Wales", "Äsh vale", "B", 9, 3, 1.5),
        (DAY, "England", "Leeds", "A", 50, 2, 3.0),
        (DAY, "England", "(not set)", "A", 70, 2, 3.0),
    ])
    out = reports.city_table(geo, DAY, DAY, search="ash", sort="aov", k=1).collect()
    assert [(r["rank"], r["city"]) for r in out] == [(1, "Ashby")]
    every = reports.city_table(geo, DAY, DAY, search="ASH", sort="aov", k=10).collect()
    assert [r["city"] for r in every] == ["Ashby", "ASHFORD"]   # NULL aov last; accents are kept
    assert every[-1]["aov"] is None
    accented = reports.city_table(geo, DAY, DAY, search="äSH", sort="sessions").collect()
    assert [r["city"] for r in accented] == ["Äsh vale"]
    assert len(reports.city_table(geo, DAY, DAY).collect()) == 4     # '(not set)' is left out


def test_top_cities_ties_break_on_region_then_city(spark):
    geo = _geo(spark, [(DAY, "Wales", "Bay", "B", 1, 0, 5.0), (DAY, "England", "Zed", "A", 1, 0, 5.0),
                       (DAY, "England", "Abe", "A", 1, 0, 5.0), (DAY, "England", "Low", "A", 1, 0, 1.0)])
    out = reports.top_cities(geo, "revenue", DAY, DAY, k=3).collect()
    assert [(r["rank"], r["region"], r["city"]) for r in out] == [(1, "England", "Abe"), (2, "England", "Zed"),
                                                                  (3, "Wales", "Bay")]


def test_city_movers_skip_unchanged_and_count_absent_as_zero(spark):
    before, now = DAY, DAY + _dt.timedelta(days=10)
    geo = _geo(spark, [(before, "England", "Up", "A", 1, 0, 0.0), (now, "England", "Up", "A", 4, 0, 0.0),
                       (before, "England", "Gone", "A", 3, 0, 0.0), (now, "England", "New", "A", 2, 0, 0.0),
                       (before, "England", "Flat", "A", 2, 0, 0.0), (now, "England", "Flat", "A", 2, 0, 0.0)])
    out = reports.city_movers(geo, "sessions", now, now, before, before, k=5).collect()
    got = {(r["direction"], r["rank"]): (r["city"], r["change"]) for r in out}
    assert got == {("gain", 1): ("Up", 3.0), ("gain", 2): ("New", 2.0), ("fall", 1): ("Gone", -3.0)}


def test_flight_cohorts_clip_dedupe_and_phases(spark):
    days = [DAY + _dt.timedelta(days=i) for i in range(20)]
    geo = _geo(spark, [(d, "England", "X", t, 1 + (t == "T"), 0, 0.0) for d in days for t in ("T", "C", "other")])
    flights = spark.createDataFrame([
        ("f", days[5], days[9], ["T", "T"], ["C"], 7, 30),
        ("f", days[5], days[9], ["T", "T"], ["C"], 7, 30),
        ("skip", days[5], days[9], ["T"], ["T"], None, None),
    ], schemas.FLIGHTS)
    rows = campaigns.flight_cohorts(geo, flights, "sessions").collect()
    assert {r["flight_id"] for r in rows} == {"f"}
    test_rows = sorted((r["date"], r["phase"], r["value"]) for r in rows if r["cohort"] == "test")
    assert test_rows[0][0] == days[0] and test_rows[-1][0] == days[19]      # clipped to the data
    assert all(v == 2.0 for _, _, v in test_rows)                           # repeated region once
    phases = {d: p for d, p, _ in test_rows}
    assert phases[days[4]] == "baseline" and phases[days[5]] == "flight" and phases[days[10]] == "carryover"


def test_flight_validation_reports_each_issue(spark):
    flights = spark.createDataFrame([
        ("dup", DAY, DAY, ["A"], ["B"], None, None),
        ("dup", DAY, DAY, ["A"], ["B"], None, None),
        ("back", DAY, DAY - _dt.timedelta(days=1), ["A"], ["B"], None, None),
        ("empty", DAY, DAY, [], [], None, None),
        ("both", DAY, DAY, ["A", "a "], ["A"], None, None),
    ], schemas.FLIGHTS)
    lookup = spark.createDataFrame([("England", "X", "A", 0.0, 0.0), ("England", "Y", "B", 0.0, 0.0)], schemas.REGION_MAP)
    got = {(r["flight_id"], r["issue"], r["detail"]) for r in campaigns.flight_validation(flights, lookup).collect()}
    assert got == {("dup", "repeated", None), ("back", "end_before_start", None), ("empty", "empty_test", None),
                   ("empty", "empty_control", None), ("both", "in_both", "A"), ("both", "unknown_region", "a ")}


def test_uplift_is_null_without_control_baseline(spark):
    cohorts = spark.createDataFrame(
        [("f", "test", DAY, "baseline", 5.0), ("f", "control", DAY, "baseline", 0.0),
         ("f", "test", DAY + _dt.timedelta(days=1), "flight", 5.0)],
        "flight_id string, cohort string, date date, phase string, value double")
    row = campaigns.campaign_uplift(cohorts).first()
    assert row["expected"] is None and row["incremental"] is None and row["uplift_pct"] is None
    assert row["control_flight"] == pytest.approx(0.0)


def test_flights_that_share_an_id_stay_apart(spark):
    days = [DAY + _dt.timedelta(days=i) for i in range(60)]
    geo = _geo(spark, [(d, "England", "X", t, 5, 0, 0.0) for d in days for t in ("T", "C")])
    flights = spark.createDataFrame([
        ("f", days[30], days[34], ["T"], ["C"], None, None),
        ("f", days[30], days[34], ["T"], ["C"], 28, 7),         # the same with the defaults written out
        ("f", days[40], days[41], ["T"], ["C"], 3, 2),          # another flight
    ], schemas.FLIGHTS)
    plain = campaigns.flight_cohorts(geo, flights, "sessions")
    assert plain.columns == ["flight_id", "cohort", "date", "phase", "value"]
    assert plain.count() == 2 * (40 + 7) and {r["value"] for r in plain.collect()} == {5.0}
    cohorts = campaigns.flight_cohorts(geo, flights, "sessions", keep_flight=True)
    assert sorted(r["test_flight"] for r in campaigns.campaign_uplift(cohorts).collect()) == [10.0, 25.0]
    assert sorted(r["test_carryover"] for r in campaigns.campaign_carryover(cohorts).collect()) == [10.0, 35.0]
    assert campaigns.incremental_volume(cohorts).count() == 6
    assert {r["index"] for r in campaigns.baseline_index(cohorts).collect()} == {100.0}


def test_weekly_channel_trend_pairs_weekdays(spark):
    now, before = _dt.date(2025, 4, 1), _dt.date(2024, 4, 2)  # both Tuesdays
    rows = [(now, "A", "Email", 3, 1.005), (before, "B", "Email", 2, 1.0), (before, "A", "Direct", 4, 2.0),
            (now, "Non-UK", "Email", 9, 9.0), (_dt.date(2024, 4, 1), "A", "Email", 7, 7.0)]
    frame = spark.createDataFrame(rows, "date date, tv_region string, channel string, sessions bigint, revenue double")
    got = {(str(r[0]), *r[1:]) for r in channel_reports.weekly_channel_trend(frame, "2025-04-01", "2025-04-08").collect()}
    assert got == {("2025-03-31", "Email", 3, 1.01, 2, 1.0), ("2025-03-31", "Direct", 0, 0.0, 4, 2.0),
                   ("2025-04-07", "Email", 0, 0.0, 0, 0.0), ("2025-04-07", "Direct", 0, 0.0, 0, 0.0)}


def test_city_reach_movers_rank_by_change(spark):
    may, year_before = _dt.date(2025, 5, 3), _dt.date(2024, 5, 9)
    rows = [(may, "England", "Up", "A", f"u{i}") for i in range(6)] + [(may + _dt.timedelta(days=1), "England", "Up", "A", "u1")]
    rows += [(year_before, "England", "Down", "A", f"u{i}") for i in range(4)] + [(may, "England", "Anonymous", "A", None)]
    rows += [(may, "England", "(not set)", "A", "x"), (may, "Paris", "Paris", "Non-UK", "x")]
    sessions = spark.createDataFrame(rows, "dt date, region string, city string, tv_region string, user_pseudo_id string")
    got = reach.city_reach_movers(reach.daily_city_sketches(sessions), "2025-05-01", "2024-05-01").collect()
    assert [tuple(r) for r in got] == [(1, "England", "Up", 6, 0, 6), (2, "England", "Down", 0, 4, -4), (3, "England", "Anonymous", 0, 0, 0)]
