"""Every query as a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name (``web_events``,
``tv_region_map``, ``households``, ``stores``, ``flights``).  Parameters take
the values a daily run over the whole history uses: the history starts on
``HISTORY_START`` and the run date is ``RUN_DATE``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import reference_sql, schemas
from regionlens.context import fresh_database, fresh_location, stored_copy
from regionlens.operators import audits, campaign_evidence, campaigns, channel_reports, reach, reports, rollups, sessions, suggestions, tracking, trends, visitors
from regionlens.operators import events as event_ops
from regionlens.operators.regions import join_region_map
from regionlens.plans import exports, jobs
from regionlens.plans.jobs import GEO_CLUSTER
from regionlens.sources import events as event_source
from regionlens.sources import files, tables
from regionlens.sources.events import read_web_events
from regionlens.sources.lookup import prepare_region_map, read_region_map

HISTORY_START = "2024-04-01"
RUN_DATE = "2025-06-30"
SHARD_START = "20240401"
SHARD_END = "20250630"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_web_events(spark, _path(data_dir, "web_events"))


def region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_region_map(spark, _path(data_dir, "tv_region_map"))


def households_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.HOUSEHOLDS).parquet(_path(data_dir, "households"))


def stores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STORES).parquet(_path(data_dir, "stores"))


def flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FLIGHTS).parquet(_path(data_dir, "flights"))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified sessions over all events, revenue kept exact."""
    return rollups.classify(web_events(spark, data_dir), region_map(spark, data_dir))


# -- events and sessions -------------------------------------------------------


def scan_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir, SHARD_START, SHARD_END)


def _scan(spark, data_dir, start, end):
    return event_source.scan_event_shards(spark, _path(data_dir, "web_events"), start, end)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.flatten_events(web_events(spark, data_dir))


def event_param(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.event_params_frame(web_events(spark, data_dir))


def event_param_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.engaged_text_frame(web_events(spark, data_dir))


def drop_sessionless(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.drop_sessionless(web_events(spark, data_dir))


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.session_keys(web_events(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = event_ops.flatten_events(web_events(spark, data_dir))
    return sessions.with_double_revenue(sessions.sessionize(flat))


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.first_touch(event_ops.flatten_events(web_events(spark, data_dir)))


def assign_tv_region(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = event_ops.flatten_events(web_events(spark, data_dir))
    labelled = join_region_map(sessions.sessionize(flat), region_map(spark, data_dir))
    return labelled.select("dt", "session_id", "country", "region", "city", "tv_region")


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = event_ops.flatten_events(web_events(spark, data_dir))
    return rollups.channel_of_sessions(sessions.sessionize(flat))


def classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.classified_sessions(web_events(spark, data_dir), region_map(spark, data_dir))


def geo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.geo_daily(classified(spark, data_dir))


def geo_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.geo_channel_daily(classified(spark, data_dir))


# -- parameters of the standard runs ------------------------------------------

PERIOD = (HISTORY_START, RUN_DATE)
# The last quarter against the one before, for city movers.
QUARTER = ("2025-04-01", "2025-06-30")
QUARTER_A_YEAR_EARLIER = ("2024-04-01", "2024-06-30")
PREVIOUS_QUARTER = ("2025-01-01", "2025-03-31")
# The last half year against the half year before it.
HALF_YEAR = ("2025-01-01", "2025-06-30")
# Visitors won in these months have three more in the data.
WINTER_HALF = ("2024-10-01", "2025-03-31")
# TV halo: the first quarter of history is the base.
HALO_BASE = ("2024-04-01", "2024-06-30")
HALO_PERIOD = ("2024-07-01", "2025-06-30")


def stored_geo_daily(spark, data_dir):
    return stored_copy(geo_daily(spark, data_dir))


def stored_geo_channel_daily(spark, data_dir):
    return stored_copy(geo_channel_daily(spark, data_dir))


# -- reports --------------------------------------------------------------------


def uk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.uk_kpis(geo_daily(spark, data_dir), *PERIOD)


def region_league(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_league(geo_daily(spark, data_dir), households_table(spark, data_dir), *PERIOD)


def household_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.household_index(geo_daily(spark, data_dir), households_table(spark, data_dir), "revenue", *PERIOD)


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_share(geo_daily(spark, data_dir), *PERIOD)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities(geo_daily(spark, data_dir), "conversion_rate", *PERIOD, k=10)


def region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_metrics(geo_daily(spark, data_dir), *PERIOD)


def city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_table(geo_daily(spark, data_dir), *PERIOD, search="", sort="revenue", k=400)


def city_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Sessions never span dates, so only the events of both quarters are read.
    first, last = (day.replace("-", "") for day in (PREVIOUS_QUARTER[0], QUARTER[1]))
    events = web_events(spark, data_dir).where(F.col("event_date").between(first, last))
    geo = stored_copy(rollups.geo_daily(rollups.classify(events, region_map(spark, data_dir))))
    return reports.city_movers(geo, "sessions", *QUARTER, *PREVIOUS_QUARTER, k=10)


def store_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_catchments(
        geo_daily(spark, data_dir), region_map(spark, data_dir), stores_table(spark, data_dir), *QUARTER
    )


def control_region_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.control_region_match(stored_geo_daily(spark, data_dir), CAMPAIGN_METRIC, *PERIOD)


def credited_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["dt", "session_id", "user_pseudo_id", "tv_region", "channel", "transactions", "revenue"]
    rows = stored_copy(classified(spark, data_dir).select(*columns))
    return channel_reports.credited_channel_revenue(rows, *HALF_YEAR)


def acquired_visitor_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors.acquired_visitor_value(classified(spark, data_dir), *WINTER_HALF)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.map_points(geo_daily(spark, data_dir), region_map(spark, data_dir), "sessions", *PERIOD)


def store_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_markers(map_points(spark, data_dir), stores_table(spark, data_dir))


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.metric_trend(stored_geo_daily(spark, data_dir), "engagement_rate", "week", "tv_region", *PERIOD)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_over_year(stored_geo_daily(spark, data_dir), "revenue", "month", "nation", *PERIOD)


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_over_period(stored_geo_daily(spark, data_dir), "sessions", "week", "tv_region", *HALF_YEAR)


def on_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.on_air(stored_geo_daily(spark, data_dir), flights_table(spark, data_dir), "transactions", "week", "tv_region", *PERIOD)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_reports.channel_mix(geo_channel_daily(spark, data_dir), "sessions", *PERIOD)


def weekly_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_reports.weekly_channel_trend(geo_channel_daily(spark, data_dir), *QUARTER)


def ratio_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    channels = geo_channel_daily(spark, data_dir)
    return channel_reports.ratio_change_drivers(channels, "conversion_rate", "channel", *QUARTER, *QUARTER_A_YEAR_EARLIER)


def tv_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_reports.tv_halo(stored_geo_channel_daily(spark, data_dir), "sessions", *HALO_PERIOD, *HALO_BASE)


# -- campaigns --------------------------------------------------------------------

CAMPAIGN_METRIC = "sessions"


def flight_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.flight_cohorts(stored_geo_daily(spark, data_dir), flights_table(spark, data_dir), CAMPAIGN_METRIC)


def _cohorts_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.flight_cohorts(
        stored_geo_daily(spark, data_dir), flights_table(spark, data_dir), CAMPAIGN_METRIC, keep_flight=True
    )


def baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.baseline_index(_cohorts_by_flight(spark, data_dir))


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_uplift(_cohorts_by_flight(spark, data_dir))


def campaign_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_carryover(_cohorts_by_flight(spark, data_dir))


def incremental_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.incremental_volume(_cohorts_by_flight(spark, data_dir))


def campaign_placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_evidence.placebo_test(stored_geo_daily(spark, data_dir), flights_table(spark, data_dir), CAMPAIGN_METRIC)


def campaign_test_planner(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_evidence.plan_tests(stored_geo_daily(spark, data_dir), flights_table(spark, data_dir), CAMPAIGN_METRIC)


def weighted_control_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    geo, flights = stored_geo_daily(spark, data_dir), flights_table(spark, data_dir)
    return jobs.weighted_control_uplift(geo, flights, CAMPAIGN_METRIC, fresh_database(spark, "campaigns"))


def flight_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.flight_validation(flights_table(spark, data_dir), region_map(spark, data_dir))


# -- audits and reach ----------------------------------------------------------------


def _sessions(spark, data_dir):
    return sessions.sessionize(event_ops.flatten_events(web_events(spark, data_dir)))


def channel_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.channel_rule_coverage(_sessions(spark, data_dir))


def unmapped_uk_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmapped_uk_cities(classified(spark, data_dir))


def lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions.lookup_suggestions(unmapped_uk_cities(spark, data_dir), region_map(spark, data_dir))


def odd_tracking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.odd_tracking_days(stored_geo_daily(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrivals(web_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_events(web_events(spark, data_dir))


def region_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.region_map_audit(region_map(spark, data_dir))


def reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    cls = stored_copy(classified(spark, data_dir).drop("ts"))
    return audits.reconcile_rollups(rollups.geo_daily(cls), rollups.geo_channel_daily(cls))


def geo_conflict_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = event_ops.flatten_events(web_events(spark, data_dir))
    return audits.geo_conflict_sessions(sessions.sessioned(flat))


def midnight_split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.midnight_split_sessions(_sessions(spark, data_dir))


def null_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.null_user_activity(event_ops.flatten_events(web_events(spark, data_dir)))


def exact_period_users(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["dt", "session_id", "user_pseudo_id", "country", "region", "city", "tv_region"]
    cls = stored_copy(classified(spark, data_dir).select(*columns))
    return reach.exact_period_users(cls, rollups.geo_daily_users(cls), *PERIOD)


def approx_period_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.approx_period_users(reach.daily_user_sketches(classified(spark, data_dir)), *PERIOD)


def approx_city_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.approx_city_users(classified(spark, data_dir))


# -- reference SQL with the parameters of these runs ------------------------------


def _d(value: str) -> str:
    return f"DATE '{value}'"


def _period(start: str, end: str) -> dict:
    return {"start": _d(start), "end": _d(end)}


_REFERENCE_PARAMS = {
    "scan_event_shards": {"shard_start": f"'{SHARD_START}'", "shard_end": f"'{SHARD_END}'"},
    "uk_kpis": _period(*PERIOD),
    "region_league": _period(*PERIOD),
    "household_index": _period(*PERIOD),
    "revenue_share": _period(*PERIOD),
    "top_cities": {**_period(*PERIOD), "k": "10"},
    "region_metrics": _period(*PERIOD),
    "city_table": {**_period(*PERIOD), "search": "''", "sort": "revenue", "k": "400"},
    "city_movers": {**_period(*QUARTER), "cmp_start": _d(PREVIOUS_QUARTER[0]), "cmp_end": _d(PREVIOUS_QUARTER[1]), "k": "10"},
    "ratio_change_drivers": {
        **_period(*QUARTER), "cmp_start": _d(QUARTER_A_YEAR_EARLIER[0]), "cmp_end": _d(QUARTER_A_YEAR_EARLIER[1]),
    },
    "map_points": _period(*PERIOD),
    "store_markers": _period(*PERIOD),
    "metric_trend": _period(*PERIOD),
    "year_over_year": _period(*PERIOD),
    "period_over_period": _period(*HALF_YEAR),
    "on_air": _period(*PERIOD),
    "channel_mix": _period(*PERIOD),
    "tv_halo": {**_period(*HALO_PERIOD), "base_start": _d(HALO_BASE[0]), "base_end": _d(HALO_BASE[1])},
    "exact_period_users": _period(*PERIOD),
    "acquired_visitor_value": _period(*WINTER_HALF),
    "trends_tab": _period(*PERIOD),
}


def reference(name: str) -> str:
    """The reference SQL of the standard run ``name`` (DuckDB dialect)."""

    jobs_sql = reference_for_jobs(name)
    if jobs_sql is not None:
        return jobs_sql
    return reference_sql.render(name, **_REFERENCE_PARAMS.get(name, {}))


# -- jobs and sinks -------------------------------------------------------------------
# Each run writes into a new namespace below the cluster's shared folder.

# A backfill run ten days before the run date leaves a refresh window to fill.
EARLIER_RUN_DATE = "2025-06-20"
# Rollup dates before this are written first, the rest after (sinks' runs).
CUT_DATE = "2025-01-01"


def _events_path(data_dir: str) -> str:
    return _path(data_dir, "web_events")


def _db(spark: SparkSession, label: str) -> str:
    return fresh_database(spark, label)


def build_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.build_region_map(region_map(spark, data_dir), _db(spark, "lookup"))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup, _ = prepare_region_map(region_map(spark, data_dir))
    name = f"{_db(spark, 'lookup')}.tv_region_map"
    tables.replace_table(lookup, name)
    return tables.replace_table(lookup, name)


def replace_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = stored_geo_daily(spark, data_dir)
    name = f"{_db(spark, 'rollup')}.geo_daily"
    tables.replace_partitioned_table(geo.where(F.col("date") < F.lit(CUT_DATE).cast("date")), name, GEO_CLUSTER)
    return tables.replace_partitioned_table(geo.where(F.col("date") >= F.lit(CUT_DATE).cast("date")), name, GEO_CLUSTER)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = stored_geo_daily(spark, data_dir)
    name = f"{_db(spark, 'rollup')}.geo_daily"
    tables.replace_partitioned_table(geo.where(F.col("date") < F.lit(CUT_DATE).cast("date")), name, GEO_CLUSTER)
    later = geo.where(F.col("date") >= F.lit(CUT_DATE).cast("date"))
    return tables.append_rows(later, name, schemas.GEO_DAILY_COLUMNS)


def full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _db(spark, "backfill")
    return jobs.full_backfill(spark, _events_path(data_dir), region_map(spark, data_dir), db, HISTORY_START, RUN_DATE)


def refresh_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _db(spark, "refresh")
    jobs.full_backfill(spark, _events_path(data_dir), region_map(spark, data_dir), db, HISTORY_START, EARLIER_RUN_DATE)
    return jobs.refresh_recent(spark, _events_path(data_dir), db, RUN_DATE)


def session_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _db(spark, "sessions")
    return jobs.session_table_backfill(spark, _events_path(data_dir), region_map(spark, data_dir), db, HISTORY_START, RUN_DATE)


def city_reach_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _db(spark, "reach")
    # Every shard, those of the run date included.
    jobs.session_table_backfill(spark, _events_path(data_dir), region_map(spark, data_dir), db, HISTORY_START, "2025-07-01")
    return jobs.city_reach_movers(spark, db, "2025-05-01", "2024-05-01")


def stored_period_users(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _db(spark, "reach")
    # Every shard, those of the run date included.
    jobs.full_backfill(spark, _events_path(data_dir), region_map(spark, data_dir), db, HISTORY_START, "2025-07-01")
    jobs.update_user_bitmaps(spark, db)
    return jobs.exact_users_by_bitmap(spark, db, *PERIOD)


def session_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _db(spark, "sessions")
    jobs.full_backfill(spark, _events_path(data_dir), region_map(spark, data_dir), db, HISTORY_START, EARLIER_RUN_DATE)
    return jobs.session_table_refresh(spark, _events_path(data_dir), db, RUN_DATE)


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.event_quarantine(web_events(spark, data_dir), _db(spark, "quality"))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    report = region_metrics(spark, data_dir)
    path = fresh_location(spark, "region-metrics-csv")
    files.export_csv(report, path)
    return files.read_csv(spark, path, report.schema)


def city_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    report = city_table(spark, data_dir).orderBy("rank")
    path = fresh_location(spark, "city-table-csv")
    files.export_csv(report, path, single_file=True)
    return files.read_csv(spark, path, report.schema)


def agency_csv_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_copy(classified(spark, data_dir).drop("ts"))
    pack = exports.tab_reports(
        stored_copy(rollups.geo_daily(rows)), stored_copy(rollups.geo_channel_daily(rows)), households_table(spark, data_dir),
        stores_table(spark, data_dir), flights_table(spark, data_dir), region_map(spark, data_dir), *QUARTER,
    )
    return exports.export_pack(pack, fresh_location(spark, "agency-pack"))


def export_flights_json(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_location(spark, "flights-json")
    files.export_flights_json(flights_table(spark, data_dir), path)
    return files.import_flights_json(spark, path)


def load_households(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_location(spark, "households-csv")
    files.export_csv(households_table(spark, data_dir), path)
    return files.load_households(spark, path)


def _shards(lo: str, hi: str) -> str:
    return f"shard BETWEEN '{lo.replace('-', '')}' AND '{hi.replace('-', '')}'"


def _day_before(day: str) -> str:
    return (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()


def _window_start(as_of: str, days: int = 4) -> str:
    return (_dt.date.fromisoformat(as_of) - _dt.timedelta(days=days)).isoformat()


def _refreshed(name: str, date_column: str) -> str:
    """Old rows before the refresh window plus the window recomputed."""

    first = _window_start(RUN_DATE)
    older = reference_sql.render(
        name,
        event_filter=_shards(HISTORY_START, _day_before(EARLIER_RUN_DATE)),
        date_filter=f"{date_column} < {_d(first)}",
    )
    lo, hi = first.replace("-", ""), RUN_DATE.replace("-", "")
    window = reference_sql.render(
        name,
        event_filter=f"{_shards(first, RUN_DATE)} AND event_date BETWEEN '{lo}' AND '{hi}'",
        date_filter="TRUE",
    )
    return f"{older}\nUNION ALL\n{window}"


def reference_for_jobs(name: str) -> str | None:
    """Reference SQL of the job and sink runs, or None when there is none."""

    backfill_filter = _shards(HISTORY_START, _day_before(RUN_DATE))
    cut = f"date >= {_d(CUT_DATE)}"
    if name in ("build_region_map", "replace_table"):
        return reference_sql.render("lookup_table")
    if name == "full_backfill":
        return reference_sql.render("rollup_between_shards", event_filter=backfill_filter, date_filter="TRUE")
    if name == "stored_period_users":
        return reference("exact_period_users")
    if name == "session_table_backfill":
        return reference_sql.render("sessions_between_shards", event_filter=backfill_filter, date_filter="TRUE")
    if name == "replace_partitioned_table":
        return reference_sql.render("rollup_between_shards", date_filter=cut)
    if name == "append_rows":
        return reference_sql.render("rollup_between_shards", date_filter="TRUE")
    if name == "refresh_recent":
        return _refreshed("rollup_between_shards", "date")
    if name == "session_table_refresh":
        return _refreshed("sessions_between_shards", "dt")
    if name == "event_quarantine":
        return reference_sql.render("quarantine_counts")
    if name == "export_csv":
        return reference("region_metrics")
    if name == "city_table_csv":
        return reference("city_table")
    if name == "export_flights_json":
        return "SELECT * FROM flights"
    if name == "load_households":
        return "SELECT * FROM households"
    return None


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.lookup_coverage(classified(spark, data_dir))
