"""Backfill, refresh and resume scenarios on small made-up event shards."""

import datetime as _dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.context import fresh_database
from regionlens.operators.rollups import classify, geo_daily
from regionlens.plans import jobs
from regionlens.sources import tables
from tests import fixtures as fx
from tests.helpers import assert_same_rows

START = _dt.date(2024, 1, 1)
CITIES = [("England", "London"), ("England", "Leeds"), ("Wales", "Bangor"), ("England", "Nowhere")]


def day(n: int) -> _dt.date:
    return START + _dt.timedelta(days=n)


def base_events() -> list[tuple]:
    """Two made-up sessions a day for ten days, each with a view and most with a purchase."""
    rows = []
    for d in range(10):
        for s in range(2):
            region, city = CITIES[(d + s) % len(CITIES)]
            user = f"u{s}"
            touch = ("google", "cpc", None) if s == 0 else None
            rows.append(fx.event(day(d), d * 100 + s, user, d * 10 + s, "view", (fx.UK, region, city), touch=touch))
            if (d + s) % 3:
                rows.append(fx.event(day(d), d * 100 + s + 0.5, user, d * 10 + s, "purchase", (fx.UK, region, city),
                                     revenue=10.0 + d + s / 4))
    return rows


def write_events(spark, rows) -> str:
    path = tempfile.mkdtemp(prefix="regionlens-events-") + "/events"
    fx.events_frame(spark, rows).write.partitionBy("shard").parquet(path)
    return path


def expected_geo(spark, rows, keep) -> list:
    kept = [r for r in rows if keep(r)]
    frame = fx.events_frame(spark, kept) if kept else spark.createDataFrame([], schemas.WEB_EVENTS)
    return geo_daily(classify(frame, fx.lookup_frame(spark))).collect()


def shard_date(row) -> _dt.date:
    return _dt.datetime.strptime(row[8], "%Y%m%d").date()


def event_date(row) -> _dt.date:
    return _dt.datetime.strptime(row[0], "%Y%m%d").date()


def in_window(row, first, last) -> bool:
    return first <= shard_date(row) <= last and first <= event_date(row) <= last


@pytest.fixture()
def db(spark):
    return fresh_database(spark, "jobtest")


def test_backfill_then_refresh(spark, db):
    rows = base_events()
    # A late purchase inside the window, one dated before the window, and a
    # row for a date beyond the run date that must disappear.
    rows.append(fx.event(day(6), 999, "u9", 999, "purchase", revenue=5.0, shard=day(8).strftime("%Y%m%d")))
    rows.append(fx.event(day(2), 998, "u8", 998, "purchase", revenue=7.0, shard=day(7).strftime("%Y%m%d")))
    path = write_events(spark, rows)
    lookup = fx.lookup_frame(spark)
    jobs.full_backfill(spark, path, lookup, db, START, day(6))
    stray = tables.read_table(spark, f"{db}.geo_daily", schemas.GEO_DAILY_COLUMNS).limit(1).withColumn(
        "date", F.lit(day(30))
    ).collect()
    tables.append_rows(spark.createDataFrame(stray, [c for c in schemas.GEO_DAILY_COLUMNS]).select(
        *schemas.GEO_DAILY_COLUMNS), f"{db}.geo_daily", schemas.GEO_DAILY_COLUMNS)
    first, last = day(5), day(9)
    expected = [r for r in expected_geo(spark, rows, lambda r: shard_date(r) <= day(5)) if r["date"] < first]
    expected += expected_geo(spark, rows, lambda r: in_window(r, first, last))
    got = jobs.refresh_recent(spark, path, db, last, 4)
    assert_same_rows(got.collect(), expected, "refresh")
    again = jobs.refresh_recent(spark, path, db, last, 4)
    assert_same_rows(again.collect(), expected, "second refresh")
    channel = tables.read_table(spark, f"{db}.geo_channel_daily", schemas.GEO_CHANNEL_DAILY_COLUMNS)
    assert channel.where(F.col("date") > last).count() == 0


def test_restated_and_emptied_shards(spark, db):
    rows = base_events()
    path = write_events(spark, rows)
    jobs.full_backfill(spark, path, fx.lookup_frame(spark), db, START, day(10))
    # Restate revenue in shard day 8 and empty shard day 7: rewrite the events.
    changed = []
    for r in rows:
        if shard_date(r) == day(7):
            continue
        if shard_date(r) == day(8) and r[6] is not None:
            r = r[:6] + ((r[6][0] * 2,),) + r[7:]
        changed.append(r)
    path2 = write_events(spark, changed)
    got = jobs.refresh_recent(spark, path2, db, day(9), 4)
    first = day(5)
    expected = [r for r in expected_geo(spark, rows, lambda r: True) if r["date"] < first]
    expected += expected_geo(spark, changed, lambda r: in_window(r, first, day(9)))
    assert_same_rows(got.collect(), expected, "restated")
    assert got.where(F.col("date") == day(7)).count() == 0


def test_remap_relabels_only_the_window(spark, db):
    rows = base_events()
    path = write_events(spark, rows)
    jobs.full_backfill(spark, path, fx.lookup_frame(spark), db, START, day(10))
    before = {(r["date"], r["city"]): r["tv_region"] for r in tables.read_table(spark, f"{db}.geo_daily").collect()}
    edited = fx.lookup_frame(spark, fx.test_lookup_rows() + [("England", "Nowhere", "East", 52.0, 0.5)])
    after = jobs.remap_and_refresh(spark, path, edited, db, day(9), 4).collect()
    for r in after:
        if r["city"] == "Nowhere":
            assert r["tv_region"] == ("East" if r["date"] >= day(5) else "UK - Other")
        elif r["date"] < day(5):
            assert before[(r["date"], r["city"])] == r["tv_region"]


def test_resume_equals_uninterrupted_backfill(spark):
    rows = base_events()
    path = write_events(spark, rows)
    whole_db, resumed_db = fresh_database(spark, "whole"), fresh_database(spark, "resumed")
    whole = jobs.full_backfill(spark, path, fx.lookup_frame(spark), whole_db, START, day(10)).collect()

    class Stop(Exception):
        pass

    def stop_after_two(index, chunk):
        if index == 1:
            raise Stop()

    with pytest.raises(Stop):
        jobs.full_backfill(spark, path, fx.lookup_frame(spark), resumed_db, START, day(10), 3, stop_after_two)
    # Half-write the next date without a progress record.
    partial = tables.read_table(spark, f"{whole_db}.geo_daily", schemas.GEO_DAILY_COLUMNS).where(
        F.col("date") == day(6)).limit(1)
    tables.append_rows(spark.createDataFrame(partial.collect(), partial.schema), f"{resumed_db}.geo_daily",
                       schemas.GEO_DAILY_COLUMNS)
    got = jobs.resume_backfill(spark, path, fx.lookup_frame(spark), resumed_db, START, day(10)).collect()
    assert_same_rows(got, whole, "resumed geo_daily")
    for table in ("geo_channel_daily",):
        a = tables.read_table(spark, f"{whole_db}.{table}").collect()
        b = tables.read_table(spark, f"{resumed_db}.{table}").collect()
        assert_same_rows(b, a, table)


def test_delete_from_date_has_no_upper_bound(spark, db):
    rows = base_events()
    jobs.full_backfill(spark, write_events(spark, rows), fx.lookup_frame(spark), db, START, day(10))
    tables.delete_from_date(spark, f"{db}.geo_daily", day(4))
    assert tables.read_table(spark, f"{db}.geo_daily").agg(F.max("date")).first()[0] == day(3)
    tables.delete_from_date(spark, f"{db}.geo_daily", day(4))
    assert tables.read_table(spark, f"{db}.geo_daily").agg(F.max("date")).first()[0] == day(3)


def test_build_region_map_rejects_repeats_and_writes_nothing(spark, db):
    from regionlens.sources.lookup import RepeatedLookupKey

    rows = fx.test_lookup_rows() + [("England", 'Lon"don', "East", 1.0, 1.0)]
    with pytest.raises(RepeatedLookupKey):
        jobs.build_region_map(fx.lookup_frame(spark, rows), db)
    assert not spark.catalog.tableExists(f"{db}.tv_region_map")


def test_period_users_from_stored_sketches(spark, db):
    rows = base_events()
    jobs.full_backfill(spark, write_events(spark, rows), fx.lookup_frame(spark), db, START, day(10))
    sessions = tables.read_table(spark, f"{db}.sessions").where(F.col("dt").between(day(2), day(7)))
    labelled = sessions.withColumn(
        "label", F.explode(F.array(F.col("tv_region"), F.when(F.col("tv_region") != "Non-UK", F.lit("UK"))))
    ).where(F.col("label").isNotNull())
    exact = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count_distinct("user_pseudo_id").alias("n")).collect()}
    approx = {r["tv_region"]: r["users_approx"] for r in jobs.period_users(spark, db, day(2), day(7)).collect()}
    assert approx == exact


def test_exact_users_from_stored_tables(spark, db):
    from regionlens.operators.reach import exact_period_users

    rows = base_events()
    jobs.full_backfill(spark, write_events(spark, rows), fx.lookup_frame(spark), db, START, day(10))
    classified = classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))
    expected = exact_period_users(classified, geo_daily(classified), day(1), day(6)).collect()
    assert_same_rows(jobs.exact_users(spark, db, day(1), day(6)).collect(), expected, "exact users")


def test_command_line_backfill_and_refresh(spark, db, tmp_path):
    from regionlens.plans import cli

    rows = base_events()
    events = write_events(spark, rows)
    lookup = str(tmp_path / "lookup")
    fx.lookup_frame(spark).write.parquet(lookup)
    assert cli.main(["backfill", "--events", events, "--lookup", lookup, "--db", db,
                     "--start", START.isoformat(), "--as-of", day(6).isoformat()]) == 0
    assert cli.main(["refresh", "--events", events, "--db", db, "--as-of", day(9).isoformat()]) == 0
    got = tables.read_table(spark, f"{db}.geo_daily", schemas.GEO_DAILY_COLUMNS).collect()
    first = day(5)
    expected = [r for r in expected_geo(spark, rows, lambda r: shard_date(r) <= day(5)) if r["date"] < first]
    expected += expected_geo(spark, rows, lambda r: in_window(r, first, day(9)))
    assert_same_rows(got, expected, "command line")


def test_backfill_takes_over_files_of_a_killed_run(spark):
    path, db = write_events(spark, base_events()), fresh_database(spark, "leftovers")
    whole = jobs.full_backfill(spark, path, fx.lookup_frame(spark), db, START, day(10)).collect()
    other = fresh_database(spark, "killed")
    folder = spark.catalog.getDatabase(other).locationUri.removeprefix("file:")
    for table in ("tv_region_map", "sessions", "geo_daily", "backfill_progress"):
        left = Path(folder, table, "_temporary", "0")
        left.mkdir(parents=True)
        (left / "part-0").write_text("made up: the rest of a stopped write")
    for _ in range(2):
        got = jobs.full_backfill(spark, path, fx.lookup_frame(spark), other, START, day(10)).collect()
        assert_same_rows(got, whole, "over leftovers")


def test_resume_after_a_second_backfill_stopped_early(spark):
    rows = base_events()
    path, db = write_events(spark, rows), fresh_database(spark, "second")
    jobs.full_backfill(spark, path, fx.lookup_frame(spark), db, START, day(10))
    moved = fx.lookup_frame(spark).withColumn("tv_region", F.lit("Elsewhere"))
    broken = moved.union(moved)  # repeated keys stop the run before it writes a table
    with pytest.raises(Exception):
        jobs.full_backfill(spark, path, broken, db, START, day(10))
    got = jobs.resume_backfill(spark, path, moved, db, START, day(10)).collect()
    expected = jobs.full_backfill(spark, path, moved, fresh_database(spark, "fresh"), START, day(10)).collect()
    assert_same_rows(got, expected, "resumed with the new lookup")


def test_resume_drops_a_date_that_lost_its_sessions(spark):
    rows = base_events()
    db = fresh_database(spark, "lost")
    jobs.full_backfill(spark, write_events(spark, rows), fx.lookup_frame(spark), db, START, day(10))
    gone = max(r[0] for r in rows)
    bare = [(*r[:4], None, *r[5:]) if r[0] == gone else r for r in rows]  # events without parameters
    path = write_events(spark, bare)
    spark.sql(f"TRUNCATE TABLE {db}.backfill_progress")
    got = jobs.resume_backfill(spark, path, fx.lookup_frame(spark), db, START, day(10)).collect()
    expected = jobs.full_backfill(spark, path, fx.lookup_frame(spark), fresh_database(spark, "bare"), START, day(10)).collect()
    assert_same_rows(got, expected, "without the lost date")


def test_bitmaps_count_the_users_of_any_period(spark, db):
    rows = base_events()
    # Made-up users who come back elsewhere, one new in the last days, and events without a user.
    rows += [fx.event(day(d), 5000 + d, f"v{d % 3}", 900 + d, "view", (fx.UK, *CITIES[d % 4])) for d in range(10)]
    rows += [fx.event(day(9), 9000, "new", 77), fx.event(day(8), 9001, None, 78)]
    path = write_events(spark, rows)
    jobs.full_backfill(spark, path, fx.lookup_frame(spark), db, START, day(8))
    jobs.update_user_bitmaps(spark, db)
    numbers = {tuple(row) for row in spark.table(f"{db}.user_numbers").collect()}
    jobs.refresh_recent(spark, path, db, day(9), days=3)
    jobs.update_user_bitmaps(spark, db, day(6))
    later = spark.table(f"{db}.user_numbers").collect()
    assert numbers < {tuple(row) for row in later} and len({row.number for row in later}) == len(later) == 6
    for start, end in ((0, 9), (3, 7), (9, 9), (8, 8), (20, 30)):
        expected = jobs.exact_users(spark, db, day(start), day(end)).collect()
        assert_same_rows(jobs.exact_users_by_bitmap(spark, db, day(start), day(end)).collect(), expected, f"{start} to {end}")
