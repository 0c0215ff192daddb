"""Jobs that maintain the lookup, the session table and both daily rollups.

Tables of one deployment live in one namespace ``db``:

* ``tv_region_map``     -- the validated lookup (quotes removed, unique keys)
* ``sessions``          -- classified sessions, partitioned by ``dt``
* ``geo_daily``         -- partitioned by ``date``, sorted by TV region and city
* ``geo_channel_daily`` -- partitioned by ``date``, sorted by TV region and channel
* ``user_sketches``     -- per-day HyperLogLog sketches of device ids per TV region
* ``backfill_progress`` -- dates whose rollup partitions a backfill completed
* ``user_numbers``      -- a number for every device id, given once
* ``user_bitmaps``      -- per-day bitmaps of these numbers per TV region
* ``event_ledger``      -- the events that repaired dates were checked against
* ``raw_events``        -- events as delivered, partitioned by ``shard`` (see ``raw_events.py``)

Every job first writes classified sessions to the session table and derives
both rollups from that table.  The written table is the lineage cut: the
event shuffle runs once per job, a lost executor never forces it again, and
exact period counts can be read from the same table later.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.context import stored_copy
from regionlens.operators import audits, campaign_evidence, reach
from regionlens.operators.events import drop_sessionless
from regionlens.operators.rollups import classify, geo_channel_daily, geo_daily
from regionlens.plans import event_ledger
from regionlens.sources import tables
from regionlens.sources.events import scan_event_shards
from regionlens.sources.lookup import prepare_region_map

BACKFILL_START = "2024-04-01"
REFRESH_DAYS = 4
GEO_CLUSTER = ["tv_region", "city"]
CHANNEL_CLUSTER = ["tv_region", "channel"]
SESSION_CLUSTER = ["tv_region", "session_id"]


def _day(value) -> _dt.date:
    if value is None:
        return _dt.date.today()
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def _shard(day: _dt.date) -> str:
    return day.strftime("%Y%m%d")


def table_names(db: str) -> dict[str, str]:
    names = [
        "tv_region_map", "sessions", "geo_daily", "geo_channel_daily", "user_sketches",
        "backfill_progress", "event_quarantine",
    ]
    return {n: f"{db}.{n}" for n in names}


def _exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def build_region_map(region_map: DataFrame, db: str) -> DataFrame:
    """Validate the hand-edited lookup and replace the lookup table with it.

    Repeated (region, city) keys fail the job before anything is written.
    """
    lookup, _ = prepare_region_map(region_map)
    return tables.replace_table(lookup, table_names(db)["tv_region_map"])


def _published_sessions(classified: DataFrame) -> DataFrame:
    return classified.withColumn("revenue", F.col("revenue").cast("double")).select(*schemas.CLASSIFIED_COLUMNS)


def _session_dates(events: DataFrame) -> list[_dt.date]:
    """Dates that have sessions, found without building any."""
    dates = drop_sessionless(events).select(F.to_date("event_date", "yyyyMMdd")).distinct()
    return [row[0] for row in dates.collect()]


def _read_sessions(spark: SparkSession, db: str) -> DataFrame:
    return tables.read_table(spark, table_names(db)["sessions"], schemas.CLASSIFIED_COLUMNS)


def _read_geo(spark: SparkSession, db: str) -> DataFrame:
    return tables.read_table(spark, table_names(db)["geo_daily"], schemas.GEO_DAILY_COLUMNS)


def _write_dates(df: DataFrame, table: str, start, cluster: list[str], column: str, new_dates) -> None:
    """Make the table's rows dated ``start`` or later exactly ``df``."""
    if _exists(df.sparkSession, table):
        tables.replace_date_range(df, table, start, None, cluster, column, new_dates, split=column == "dt")
    else:
        tables.replace_partitioned_table(df, table, cluster, column, split=column == "dt")


def _derived(sessions: DataFrame) -> list[tuple[str, DataFrame, list[str]]]:
    """The tables derived from classified sessions, with their cluster keys."""
    return [
        ("geo_daily", geo_daily(sessions), GEO_CLUSTER),
        ("geo_channel_daily", geo_channel_daily(sessions), CHANNEL_CLUSTER),
        ("user_sketches", reach.daily_user_sketches(sessions), ["tv_region"]),
    ]


def _record_progress(
    spark: SparkSession, db: str, dates: list[_dt.date], start: _dt.date, as_of: _dt.date, reset: bool = False
) -> None:
    frame = spark.createDataFrame([(d, start, as_of) for d in dates], "date date, start date, as_of date")
    table = table_names(db)["backfill_progress"]
    if reset or not _exists(spark, table):
        tables.replace_table(frame, table)
    else:
        frame.write.insertInto(table)


def _chunks(dates: list[_dt.date], chunk_days: int | None) -> list[list[_dt.date]]:
    if not dates:
        return [[]]
    if not chunk_days:
        return [dates]
    out, current = [], []
    for d in dates:
        if current and (d - current[0]).days >= chunk_days:
            out.append(current)
            current = []
        current.append(d)
    out.append(current)
    return out


def write_tables(classified: DataFrame, db: str) -> None:
    """Replace the session table with ``classified`` and the tables derived from it, whole."""
    names = table_names(db)
    event_ledger.strike(classified.sparkSession, db)
    tables.replace_partitioned_table(_published_sessions(classified), names["sessions"], SESSION_CLUSTER, "dt", split=True)
    for key, frame, cluster in _derived(_read_sessions(classified.sparkSession, db)):
        tables.replace_partitioned_table(frame, names[key], cluster)


def rewrite_dates(sessions: DataFrame, db: str, dates: list[_dt.date]) -> None:
    """Make the rows of ``dates`` in all tables those of ``sessions``, a stored copy.

    ``geo_daily`` comes last: a date that differs there may be open in the
    other tables, one that does not is finished in all of them.
    """
    if not dates:
        return
    spark, names = sessions.sparkSession, table_names(db)
    part = sessions.where(F.col("dt").isin(dates))
    held = {row[0] for row in part.select("dt").distinct().collect()}
    gone = [day for day in dates if day not in held]
    frames = {key: (frame, cluster, "date") for key, frame, cluster in _derived(part)}
    frames = {"sessions": (part, SESSION_CLUSTER, "dt"), **frames}
    for key in ("sessions", "user_sketches", "geo_channel_daily", "geo_daily"):
        frame, cluster, column = frames[key]
        if held:
            tables.overwrite_partitions(frame, names[key], cluster, column, stored=key == "sessions")
        tables.drop_partitions(spark, names[key], column, gone)


def session_table_backfill(
    spark: SparkSession, events_path: str, region_map: DataFrame, db: str, start=BACKFILL_START, as_of=None
) -> DataFrame:
    """Rebuild the lookup and replace the session table whole from every shard
    between ``start`` and the day before ``as_of``."""
    start, as_of = _day(start), _day(as_of)
    event_ledger.strike(spark, db)
    lookup = build_region_map(region_map, db)
    events = scan_event_shards(spark, events_path, _shard(start), _shard(as_of - _dt.timedelta(days=1)))
    classified = _published_sessions(classify(events, lookup))
    tables.replace_partitioned_table(classified, table_names(db)["sessions"], SESSION_CLUSTER, "dt", split=True)
    return _read_sessions(spark, db)


def full_backfill(
    spark: SparkSession,
    events_path: str,
    region_map: DataFrame,
    db: str,
    start=BACKFILL_START,
    as_of=None,
    chunk_days: int | None = None,
    on_chunk: Callable[[int, list[_dt.date]], None] | None = None,
) -> DataFrame:
    """Rebuild the lookup, the session table and both rollups from every shard
    between ``start`` and the day before ``as_of``.

    Rollups are written whole, or in date chunks of ``chunk_days`` with each
    chunk's dates recorded as complete once both tables hold them, so a stopped
    run can be finished by ``resume_backfill``.  Returns ``geo_daily``.
    """
    names = table_names(db)
    start, as_of = _day(start), _day(as_of)
    # Nothing of an earlier run counts as done once this one changes a table.
    _record_progress(spark, db, [], start, as_of, reset=True)
    sessions = session_table_backfill(spark, events_path, region_map, db, start, as_of)
    dates = tables.partition_dates(spark, names["sessions"])
    for i, chunk in enumerate(_chunks(dates, chunk_days)):
        part = sessions.where(F.col("dt").between(chunk[0], chunk[-1])) if chunk else sessions
        for key, frame, cluster in _derived(part):
            if i == 0:
                tables.replace_partitioned_table(frame, names[key], cluster)
            else:
                tables.overwrite_partitions(frame, names[key], cluster)
        _record_progress(spark, db, chunk, start, as_of)
        if on_chunk is not None:
            on_chunk(i, chunk)
    return _read_geo(spark, db)


def resume_backfill(
    spark: SparkSession, events_path: str, region_map: DataFrame, db: str, start=BACKFILL_START, as_of=None
) -> DataFrame:
    """Finish a stopped backfill: recompute every date from the first one the
    progress table does not record as complete, keep the earlier dates.

    The dates a backfill must produce are the event dates of its shards, found
    by a scan of one column; only events dated from the first missing date on
    are sessionized again.
    """
    names = table_names(db)
    start, as_of = _day(start), _day(as_of)
    lookup = build_region_map(region_map, db)
    events = scan_event_shards(spark, events_path, _shard(start), _shard(as_of - _dt.timedelta(days=1)))
    expected = sorted(
        r[0] for r in events.select(F.to_date("event_date", "yyyyMMdd").alias("d")).distinct().collect()
    )
    done = set()
    if _exists(spark, names["backfill_progress"]) and _exists(spark, names["geo_daily"]) and _exists(
        spark, names["geo_channel_daily"]
    ):
        progress = spark.table(names["backfill_progress"]).where((F.col("start") == F.lit(start)) & (F.col("as_of") == F.lit(as_of)))
        done = {r["date"] for r in progress.select("date").collect()}
    missing = [d for d in expected if d not in done]
    if not missing:
        last = expected[-1] + _dt.timedelta(days=1) if expected else start
        for key in ("geo_daily", "geo_channel_daily", "user_sketches"):
            if _exists(spark, names[key]):
                tables.delete_from_date(spark, names[key], last)
        return _read_geo(spark, db)
    event_ledger.strike(spark, db)
    first = missing[0]
    redo = [d for d in expected if d >= first]
    recent = events.where(F.col("event_date") >= F.lit(_shard(first)))
    classified = _published_sessions(classify(recent, lookup))
    # A date may have events but no session any more: keep only the dates that sessions have.
    held = _session_dates(recent)
    _write_dates(classified, names["sessions"], first, SESSION_CLUSTER, "dt", held)
    sessions = _read_sessions(spark, db).where(F.col("dt") >= F.lit(first))
    for key, frame, cluster in _derived(sessions):
        _write_dates(frame, names[key], first, cluster, "date", held)
    _record_progress(spark, db, redo, start, as_of)
    return _read_geo(spark, db)


def session_table_refresh(spark: SparkSession, events_path: str, db: str, as_of=None, days: int = REFRESH_DAYS) -> DataFrame:
    """Replace the session table's dates from ``as_of - days`` on with the
    sessions of events whose shard and event date both lie in that window.

    Older dates stay untouched and no row dated after ``as_of`` remains.
    """
    names = table_names(db)
    as_of = _day(as_of)
    first = as_of - _dt.timedelta(days=days)
    lo, hi = _shard(first), _shard(as_of)
    events = scan_event_shards(spark, events_path, lo, hi).where(F.col("event_date").between(lo, hi))
    lookup = spark.table(names["tv_region_map"])
    classified = _published_sessions(classify(events, lookup))
    event_ledger.strike(spark, db, first, as_of)
    _write_dates(classified, names["sessions"], first, SESSION_CLUSTER, "dt", _session_dates(events))
    return _read_sessions(spark, db)


def refresh_recent(spark: SparkSession, events_path: str, db: str, as_of=None, days: int = REFRESH_DAYS) -> DataFrame:
    """Daily refresh: recompute the trailing ``days + 1`` dates of both rollups.

    Sessions of the window are classified once (into the session table) and
    both rollups are derived from them; each table's window dates are
    overwritten, and window dates without new rows are dropped.
    """
    names = table_names(db)
    as_of = _day(as_of)
    first = as_of - _dt.timedelta(days=days)
    session_table_refresh(spark, events_path, db, as_of, days)
    window = _read_sessions(spark, db).where(F.col("dt") >= F.lit(first))
    new_dates = [d for d in tables.partition_dates(spark, names["sessions"]) if d >= first]
    for key, frame, cluster in _derived(window):
        _write_dates(frame, names[key], first, cluster, "date", new_dates)
    return _read_geo(spark, db)


def remap_and_refresh(
    spark: SparkSession, events_path: str, edited_region_map: DataFrame, db: str, as_of=None, days: int = REFRESH_DAYS
) -> DataFrame:
    """Load an edited lookup, then refresh the trailing window with it; older
    dates keep the labels they were written with."""
    build_region_map(edited_region_map, db)
    return refresh_recent(spark, events_path, db, as_of, days)


def exact_users(spark: SparkSession, db: str, start, end) -> DataFrame:
    """Exact distinct users and sessions per TV region and for the UK over a
    period, read from the stored session table (pruned to the period's date
    partitions), beside the over-counting sum of stored rollup users."""
    sessions = _read_sessions(spark, db).where(F.col("dt").between(_day(start), _day(end)))
    return reach.exact_period_users(sessions, _read_geo(spark, db), start, end)


def update_user_bitmaps(spark: SparkSession, db: str, first=None) -> DataFrame:
    """Number new users and write the bitmaps of all dates, or of those from ``first`` on.

    To be run after the session table changed; ``user_numbers`` only grows.
    """
    sessions, names = _read_sessions(spark, db), (f"{db}.user_numbers", f"{db}.user_bitmaps")
    sessions = sessions if first is None else sessions.where(F.col("dt") >= F.lit(_day(first)))
    tables.ensure_table(spark.createDataFrame([], "user_pseudo_id string, number bigint"), names[0])
    stored_copy(reach.new_user_numbers(sessions, spark.table(names[0])), "numbers").write.insertInto(names[0])
    bitmaps = reach.daily_user_bitmaps(sessions, spark.table(names[0]))
    cluster = ["tv_region", "bucket"]
    if first is None or not _exists(spark, names[1]):
        return tables.replace_partitioned_table(bitmaps, names[1], cluster)
    tables.replace_date_range(bitmaps, names[1], _day(first), None, cluster)
    return tables.read_table(spark, names[1], bitmaps.columns)


def forget_users(users: DataFrame, db: str, dates: list[_dt.date]) -> None:
    """Take erased ``users`` out of the numbers, bitmaps and city sketches, where these are kept.

    The session table must be without them already; ``dates`` are those on which they had events.
    """
    spark, numbers = users.sparkSession, f"{db}.user_numbers"
    sessions = _read_sessions(spark, db).where(F.col("dt").isin(dates))
    derived = {"city_sketches": (reach.daily_city_sketches(sessions), ["region", "city"])}
    if _exists(spark, numbers):
        derived["user_bitmaps"] = (reach.daily_user_bitmaps(sessions, spark.table(numbers)), ["tv_region", "bucket"])
    for name, (frame, cluster) in derived.items():
        table = f"{db}.{name}"
        if _exists(spark, table):
            stored = stored_copy(frame, name)
            held = {row[0] for row in stored.select("date").distinct().collect()}
            if held:
                tables.overwrite_partitions(stored, table, cluster)
            tables.drop_partitions(spark, table, "date", [day for day in dates if day not in held])
    if _exists(spark, numbers):
        kept = spark.table(numbers).join(users, "user_pseudo_id", "left_anti")
        tables.replace_table(stored_copy(kept, "numbers"), numbers)


def exact_users_by_bitmap(spark: SparkSession, db: str, start, end) -> DataFrame:
    """What ``exact_users`` returns, from the stored bitmaps and ``geo_daily`` alone."""
    return reach.bitmap_period_users(spark.table(f"{db}.user_bitmaps"), _read_geo(spark, db), start, end)


def city_reach_movers(spark: SparkSession, db: str, month, comparison_month) -> DataFrame:
    """UK cities by the change of their estimated users between two months.

    The session table is summed up once, to one sketch per city and day in
    ``city_sketches``; both months are merged from these.
    """
    table = f"{db}.city_sketches"
    daily = reach.daily_city_sketches(_read_sessions(spark, db))
    stored = tables.replace_partitioned_table(daily, table, ["region", "city"])
    return reach.city_reach_movers(stored, month, comparison_month)


def city_reach(spark: SparkSession, db: str) -> DataFrame:
    """Estimated distinct users per UK city and month over the stored session
    table: one pass over sessions, never over raw events."""
    return reach.approx_city_users(_read_sessions(spark, db))


def period_users(spark: SparkSession, db: str, start, end) -> DataFrame:
    """Estimated distinct users per TV region and for the UK over any period,
    from the stored per-day sketches (a union of a few kilobytes per day)."""
    return reach.approx_period_users(spark.table(table_names(db)["user_sketches"]), start, end)


def weighted_control_uplift(geo: DataFrame, flights: DataFrame, metric: str, db: str) -> DataFrame:
    """Campaign uplift against a fitted mix of regions.

    Writes the weights to ``control_weights``, a row per flight and region.
    """
    found = stored_copy(campaign_evidence.weighted_controls(geo, flights, metric), "weights")
    definition = [name for name in found.columns if name in schemas.FLIGHTS.names]
    tables.replace_table(found.select(*definition, F.explode("weights").alias("tv_region", "weight")), f"{db}.control_weights")
    columns = ["fit_days", "controls", "actual", "expected", "incremental", "uplift_pct"]
    return found.select("flight_id", "start_date", "end_date", *columns)


def event_quarantine(events: DataFrame, db: str) -> DataFrame:
    """Write every raw event the rollups drop or read oddly, with its reasons,
    to the quarantine table (one folder per shard); return rows per reason."""
    flagged = audits.quarantine_reasons(events).where(F.size("reasons") > 0)
    table = table_names(db)["event_quarantine"]
    flagged = stored_copy(flagged, "flagged")
    tables.replace_partitioned_table(flagged, table, ["event_date", "event_timestamp"], "shard", stored=True)
    return audits.quarantine_counts(events.sparkSession.table(table))
