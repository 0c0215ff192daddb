"""Laws the reports must obey, and the worked campaign and household examples."""

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from regionlens.operators import campaigns, channel_reports, reports
from regionlens.plans import runs
from regionlens import schemas

DAY = _dt.date(2024, 1, 1)


def _geo(spark, rows):
    """Made-up rollup rows: (date, tv_region, sessions, revenue)."""
    full = [(d, "United Kingdom", "England", f"c-{t}", t, s, s, 0, s, 0, r) for d, t, s, r in rows]
    return spark.createDataFrame(full, "date date, country string, region string, city string, tv_region string, "
                                       "sessions bigint, users bigint, new_users bigint, engaged_sessions bigint, "
                                       "transactions bigint, revenue double")


def test_shares_sum_to_one(spark, sf001):
    shares = [r["share"] for r in runs.revenue_share(spark, sf001).collect() if r["share"] is not None]
    assert sum(shares) == pytest.approx(1.0)
    mix = runs.channel_mix(spark, sf001).groupBy("week", "tv_region").agg(F.sum("share").alias("s"))
    assert all(r["s"] is None or abs(r["s"] - 1) < 1e-9 for r in mix.collect())


def test_household_weighted_index_is_100(spark, sf001):
    rows = [r for r in runs.household_index(spark, sf001).collect() if r["index"] is not None]
    weighted = sum(r["index"] * r["households"] for r in rows) / sum(r["households"] for r in rows)
    assert weighted == pytest.approx(100.0)


def test_household_worked_example(spark):
    geo = _geo(spark, [(DAY, "A", 1, 300.0), (DAY, "B", 1, 100.0)])
    households = spark.createDataFrame([("A", 1000), ("B", 3000)], schemas.HOUSEHOLDS)
    got = {r["tv_region"]: r["index"] for r in reports.household_index(geo, households, "revenue", DAY, DAY).collect()}
    assert got["A"] == pytest.approx(300.0) and got["B"] == pytest.approx(33.333333, rel=1e-6)


def _cohorts(spark, rows):
    """Made-up cohort rows: (flight, cohort, phase, value)."""
    return spark.createDataFrame(
        [(f, c, DAY + _dt.timedelta(days=i), p, float(v)) for i, (f, c, p, v) in enumerate(rows)],
        "flight_id string, cohort string, date date, phase string, value double",
    )


def test_campaign_worked_example(spark):
    rows = [("f", "test", "baseline", 200), ("f", "control", "baseline", 400),
            ("f", "test", "flight", 150), ("f", "control", "flight", 240),
            ("f", "test", "carryover", 60), ("f", "control", "carryover", 100)]
    cohorts = _cohorts(spark, rows)
    up = campaigns.campaign_uplift(cohorts).first()
    assert (up["expected"], up["incremental"], up["uplift_pct"]) == pytest.approx((120, 30, 25))
    co = campaigns.campaign_carryover(cohorts).first()
    assert (co["expected"], co["incremental"], co["uplift_pct"]) == pytest.approx((50, 10, 20))
    vol = {r["span"]: r for r in campaigns.incremental_volume(cohorts).collect()}
    both = vol["flight_and_carryover"]
    assert (both["actual"], both["control"], both["expected"], both["incremental"]) == pytest.approx((210, 340, 170, 40))
    assert both["uplift_pct"] == pytest.approx(23.5294, rel=1e-4)
    assert both["incremental"] == pytest.approx(vol["flight"]["incremental"] + vol["carryover"]["incremental"])


def test_proportional_test_cohort_has_no_uplift(spark):
    rows = []
    for day in range(40):
        phase = "baseline" if day < 28 else ("flight" if day < 35 else "carryover")
        control = 10 + day % 7
        rows += [("f", "control", phase, control), ("f", "test", phase, 3 * control)]
    cohorts = spark.createDataFrame(
        [(f, c, DAY + _dt.timedelta(days=i // 2), p, float(v)) for i, (f, c, p, v) in enumerate(rows)],
        "flight_id string, cohort string, date date, phase string, value double",
    )
    assert campaigns.campaign_uplift(cohorts).first()["uplift_pct"] == pytest.approx(0.0, abs=1e-9)


def test_baseline_indexes_average_100(spark, sf001):
    idx = runs.baseline_index(spark, sf001).where("phase = 'baseline' AND base_mean IS NOT NULL AND base_mean > 0")
    means = idx.groupBy("flight_id", "cohort").agg(F.avg("index").alias("m")).collect()
    assert means and all(r["m"] == pytest.approx(100.0) for r in means)


def test_exact_users_never_exceed_summed(spark, sf001):
    assert all(r["users"] <= r["summed_users"] for r in runs.exact_period_users(spark, sf001).collect())


def test_approx_users_within_tolerance(spark, sf001):
    exact = {r["tv_region"]: r["users"] for r in runs.exact_period_users(spark, sf001).collect()}
    approx = {r["tv_region"]: r["users_approx"] for r in runs.approx_period_users(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, value in exact.items():
        limit = 5 if value < 100 else 0.05 * value
        assert abs(approx[key] - value) <= limit, key


def test_approx_city_users_within_tolerance(spark, sf001):
    classified = runs.classified(spark, sf001).where("tv_region <> 'Non-UK' AND city <> '(not set)'")
    exact = classified.groupBy(F.trunc("dt", "month").alias("month"), "region", "city").agg(
        F.count_distinct("user_pseudo_id").alias("users")
    )
    joined = exact.join(runs.approx_city_users(spark, sf001), ["month", "region", "city"], "full")
    for r in joined.collect():
        limit = 5 if r["users"] < 100 else 0.05 * r["users"]
        assert abs(r["users_approx"] - r["users"]) <= limit


def test_tv_halo_index_of_flat_series_is_100(spark):
    rows = [(DAY + _dt.timedelta(days=i), "A", "Direct", 4, 4, 0, 0, 0.0) for i in range(56)]
    channels_df = spark.createDataFrame(rows, "date date, tv_region string, channel string, sessions bigint, "
                                              "users bigint, engaged_sessions bigint, transactions bigint, revenue double")
    halo = channel_reports.tv_halo(channels_df, "sessions", "2024-01-29", "2024-02-25", "2024-01-01", "2024-01-28")
    assert all(r["index"] == pytest.approx(100.0) for r in halo.collect())
