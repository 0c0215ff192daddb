"""Every standard run against its reference SQL in DuckDB."""

import pytest

from regionlens import reference_sql
from regionlens.plans import runs, tabs
from regionlens.streaming import runs as stream_runs
from tests.conftest import duck_views
from tests.helpers import assert_same_rows, duck_rows, spark_rows

EVENT_QUERIES = [
    "scan_event_shards", "flatten_events", "event_param", "event_param_text", "drop_sessionless",
    "session_key", "sessionize", "first_touch", "assign_tv_region", "classify_channel",
    "classified_sessions", "geo_daily", "geo_channel_daily",
]
REPORT_QUERIES = [
    "uk_kpis", "region_league", "household_index", "revenue_share", "top_cities", "region_metrics",
    "city_table", "city_movers", "map_points", "store_markers", "metric_trend", "year_over_year",
    "period_over_period", "on_air", "channel_mix", "tv_halo", "flight_cohorts", "baseline_index",
    "campaign_uplift", "campaign_carryover", "incremental_volume", "campaign_placebo_test", "flight_validation",
    "channel_rule_coverage", "unmapped_uk_cities", "late_arrivals", "duplicate_events",
    "region_map_audit", "reconcile_rollups", "geo_conflict_sessions", "midnight_split_sessions",
    "null_user_activity", "exact_period_users", "lookup_coverage",
    "odd_tracking_days", "ratio_change_drivers", "acquired_visitor_value", "campaign_test_planner",
]
JOB_QUERIES = [
    "build_region_map", "replace_table", "replace_partitioned_table", "append_rows", "full_backfill",
    "refresh_recent", "session_table_backfill", "session_table_refresh", "event_quarantine", "export_csv", "city_table_csv",
    "export_flights_json", "load_households", "stored_period_users",
]


def _run(name):
    return getattr(tabs, f"{name}_run", None) or getattr(runs, name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_job_matches_reference(spark, sf0001, name):
    con = duck_views(sf0001)
    assert_same_rows(spark_rows(_run(name)(spark, sf0001)), duck_rows(con, runs.reference(name)), name)


def test_stream_equals_batch(spark, sf0001, monkeypatch):
    con = duck_views(sf0001)
    db = stream_runs._run(spark, sf0001)
    monkeypatch.setattr(stream_runs, "_run", lambda *args: db)  # one run of the stream maintains all tables
    for name, query in (
        ("classified_sessions", stream_runs.streaming_classified_sessions),
        ("geo_daily", stream_runs.streaming_geo_daily),
        ("geo_channel_daily", stream_runs.streaming_channel_daily),
    ):
        assert_same_rows(spark_rows(query(spark, sf0001)), duck_rows(con, runs.reference(name)), name)


@pytest.mark.parametrize("name", ["classified_sessions", "geo_daily", "late_arrivals", "duplicate_events",
                                  "null_user_activity", "flight_validation", "on_air", "tv_halo"])
def test_odd_rows(spark, data_root, sf001, name, monkeypatch):
    """Nulls, repeated rows and repeated keys; the odd lookup repeats keys, so
    the clean lookup stands in for the joins that need one."""
    from regionlens.sources.lookup import read_region_map

    odd = str(data_root / "odd")
    monkeypatch.setattr(runs, "region_map", lambda s, d: read_region_map(s, f"{sf001}/tv_region_map.parquet"))
    con = duck_views(odd, lookup_dir=sf001)
    assert_same_rows(spark_rows(_run(name)(spark, odd)), duck_rows(con, runs.reference(name)), name)


def test_every_sql_file_renders():
    for name in reference_sql.available():
        assert "{{" not in reference_sql.render(name, start="DATE '2024-01-01'", end="DATE '2024-01-31'",
                                                 shard_start="'x'", shard_end="'y'", k="1", search="''",
                                                 sort="sessions", cmp_start="DATE '2024-01-01'",
                                                 cmp_end="DATE '2024-01-02'", base_start="DATE '2024-01-01'",
                                                 base_end="DATE '2024-01-02'")
