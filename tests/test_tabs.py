"""The tab results against the reports they gather, and streamed user estimates."""

import pytest
from pyspark.sql import functions as F

from regionlens.plans import runs, tabs
from regionlens.streaming import runs as stream_runs


def _same(a, b) -> bool:
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b))


def test_overview_tab_repeats_its_reports(spark, sf001):
    tab = tabs.overview_tab_run(spark, sf001)
    kpis = runs.uk_kpis(spark, sf001).first().asDict()
    got = {r["measure"]: r["value"] for r in tab.where("section = 'uk_kpis'").collect()}
    assert got == pytest.approx({k: (None if v is None else float(v)) for k, v in kpis.items()})
    league = {r["tv_region"]: r for r in runs.region_league(spark, sf001).collect()}
    for r in tab.where("section = 'region_league'").collect():
        expected = league[r["tv_region"]][r["measure"]]
        assert r["rank"] == league[r["tv_region"]]["rank"]
        assert (r["value"] is None and expected is None) or r["value"] == pytest.approx(float(expected))
    revenue_top = runs.top_cities(spark, sf001)
    from regionlens.operators import reports

    expected = reports.top_cities(runs.geo_daily(spark, sf001), "revenue", *runs.PERIOD).collect()
    got = tab.where("section = 'top_cities'").orderBy("rank").collect()
    assert [(r["rank"], r["region"], r["city"]) for r in got] == [(r["rank"], r["region"], r["city"]) for r in expected]
    assert all(_same(a["value"], b["value"]) for a, b in zip(got, expected))
    assert revenue_top.count() == len(expected)


def test_campaign_tab_matches_campaign_reports(spark, sf001):
    tab = {r["flight_id"]: r for r in tabs.campaign_impact_tab_run(spark, sf001).collect()}
    uplift = {r["flight_id"]: r for r in runs.campaign_uplift(spark, sf001).collect()}
    carry = {r["flight_id"]: r for r in runs.campaign_carryover(spark, sf001).collect()}
    volume = {(r["flight_id"], r["span"]): r for r in runs.incremental_volume(spark, sf001).collect()}
    issues = runs.flight_validation(spark, sf001).collect()
    flights = {r["flight_id"] for r in runs.flights_table(spark, sf001).collect()}
    assert set(tab) == flights
    for fid, row in uplift.items():
        t = tab[fid]
        assert t["analysed"]
        assert _same(t["flight_uplift_pct"], row["uplift_pct"])
        assert _same(t["carryover_expected"], carry[fid]["expected"])
        assert _same(t["carryover_uplift_pct"], carry[fid]["uplift_pct"])
        assert _same(t["total_incremental"], volume[(fid, "flight_and_carryover")]["incremental"])
    for r in issues:
        assert any(i.startswith(r["issue"]) for i in tab[r["flight_id"]]["issues"])


def test_streamed_user_estimates_within_tolerance(spark, sf0001):
    exact = runs.classified(spark, sf0001).groupBy(F.col("dt").alias("date"), "tv_region").agg(
        F.count_distinct("user_pseudo_id").alias("users")
    )
    approx = stream_runs.streaming_approx_users(spark, sf0001)
    joined = exact.join(approx, ["date", "tv_region"], "full").collect()
    assert joined
    for r in joined:
        limit = 5 if r["users"] < 100 else 0.05 * r["users"]
        assert abs(r["users_approx"] - r["users"]) <= limit
