"""Calendar edge cases of trends: leap days, partial buckets, shifted periods, flights."""

import datetime as _dt

import pytest

from regionlens import schemas
from regionlens.operators import trends


def _geo(spark, days):
    """Made-up rollup rows: one UK row per (date, sessions) with revenue = sessions."""
    rows = [(d, "United Kingdom", "England", "Town", "A", s, s, 0, s, 0, float(s)) for d, s in days]
    return spark.createDataFrame(rows, "date date, country string, region string, city string, tv_region string, "
                                       "sessions bigint, users bigint, new_users bigint, engaged_sessions bigint, "
                                       "transactions bigint, revenue double")


def D(text):
    return _dt.date.fromisoformat(text)


def test_year_over_year_month_grain_handles_leap_day(spark):
    geo = _geo(spark, [(D("2024-02-28"), 1), (D("2024-02-29"), 10), (D("2024-03-31"), 100), (D("2025-02-28"), 5),
                       (D("2025-03-30"), 7)])
    # Whole February 2025 compares with the whole of February 2024 (29 days).
    whole = {r["bucket"]: r for r in trends.year_over_year(geo, "sessions", "month", "tv_region",
                                                           "2025-02-01", "2025-02-28").collect()}
    assert whole[D("2025-02-01")]["prior_value"] == 11
    # A partial March 2025 (1st to 30th) maps day by day: 2024-03-31 is outside.
    part = {r["bucket"]: r for r in trends.year_over_year(geo, "sessions", "month", "tv_region",
                                                          "2025-03-01", "2025-03-30").collect()}
    assert part[D("2025-03-01")]["prior_value"] == 0 and part[D("2025-03-01")]["pct_change"] is None


def test_week_grain_uses_364_days_and_partial_edges(spark):
    geo = _geo(spark, [(D("2024-01-03"), 4), (D("2025-01-01"), 8), (D("2025-01-06"), 2)])
    rows = {r["bucket"]: r for r in trends.year_over_year(geo, "sessions", "week", "tv_region",
                                                          "2025-01-01", "2025-01-07").collect()}
    # 2025-01-01 is a Wednesday; its week starts Monday 2024-12-30 and holds 1st to 5th only.
    assert set(rows) == {D("2024-12-30"), D("2025-01-06")}
    assert rows[D("2024-12-30")]["value"] == 8
    assert rows[D("2024-12-30")]["prior_value"] == 4      # 2024-01-03 + 364 days = 2025-01-01
    assert rows[D("2024-12-30")]["pct_change"] == pytest.approx(100.0)
    assert rows[D("2025-01-06")]["value"] == 2 and rows[D("2025-01-06")]["prior_value"] == 0


def test_period_over_period_shifts_by_period_length(spark):
    geo = _geo(spark, [(D("2024-01-01"), 3), (D("2024-01-05"), 6), (D("2024-01-10"), 9)])
    rows = {r["bucket"]: r for r in trends.period_over_period(geo, "sessions", "day", "tv_region",
                                                              "2024-01-06", "2024-01-10").collect()}
    assert len(rows) == 5
    assert rows[D("2024-01-06")]["prior_value"] == 3   # 2024-01-01 + 5 days
    assert rows[D("2024-01-10")]["prior_value"] == 6 and rows[D("2024-01-10")]["value"] == 9


def test_on_air_nation_and_invalid_flights(spark):
    geo = _geo(spark, [(D("2024-01-01"), 1), (D("2024-01-08"), 1), (D("2024-01-15"), 1)])
    flights = spark.createDataFrame([
        ("f1", D("2024-01-09"), D("2024-01-10"), ["B"], ["C"], None, None),
        ("f1", D("2024-01-09"), D("2024-01-10"), ["B"], ["C"], None, None),
        ("bad", D("2024-01-20"), D("2024-01-02"), ["A"], ["C"], None, None),
    ], schemas.FLIGHTS)
    nation = {r["bucket"]: r["on_air"] for r in trends.on_air(geo, flights, "sessions", "week", "nation",
                                                              "2024-01-01", "2024-01-21").collect()}
    assert nation == {D("2024-01-01"): False, D("2024-01-08"): True, D("2024-01-15"): False}
    region = trends.on_air(geo, flights, "sessions", "week", "tv_region", "2024-01-01", "2024-01-21").collect()
    assert len(region) == 3 and not any(r["on_air"] for r in region)
