"""Repairs of stored history on small made-up event shards."""

import pytest

from regionlens import schemas
from regionlens.context import fresh_database
from regionlens.operators.rollups import classify
from regionlens.plans import jobs, repairs
from regionlens.sources import tables
from regionlens.sources.lookup import RepeatedLookupKey
from tests import fixtures as fx
from tests.helpers import assert_same_rows
from tests.test_jobs import START, base_events, day, write_events

COLUMNS = {"geo_daily": schemas.GEO_DAILY_COLUMNS, "geo_channel_daily": schemas.GEO_CHANNEL_DAILY_COLUMNS,
           "sessions": schemas.CLASSIFIED_COLUMNS, "tv_region_map": ["region", "city", "tv_region"]}


def assert_same_tables(spark, db, other):
    for name, columns in COLUMNS.items():
        left, right = (tables.read_table(spark, f"{d}.{name}", columns).collect() for d in (db, other))
        assert_same_rows(left, right, name)


def stop_before(monkeypatch, table):
    """Make the next write of a table's partitions fail."""
    write = tables.overwrite_partitions

    def failing(df, name, *args, **kwargs):
        if name.endswith(f".{table}"):
            raise RuntimeError("stopped")
        write(df, name, *args, **kwargs)

    monkeypatch.setattr(tables, "overwrite_partitions", failing)


@pytest.mark.parametrize("stop", [None, "geo_channel_daily", "geo_daily"])
def test_repair_rebuilds_only_wrong_dates(spark, monkeypatch, stop):
    rows = base_events()
    late = fx.event(day(2), 999, "u9", 999, "purchase", revenue=5.0, shard=day(8).strftime("%Y%m%d"))
    stray = fx.event(day(20), 1, "u1", 1)
    missed = day(5).strftime("%Y%m%d")
    lookup = fx.lookup_frame(spark)
    db, whole = fresh_database(spark, "repair"), fresh_database(spark, "whole")
    path = write_events(spark, [*rows, late])
    jobs.full_backfill(spark, path, lookup, whole, START, day(10))
    jobs.build_region_map(lookup, db)
    jobs.write_tables(classify(fx.events_frame(spark, [*[r for r in rows if r[0] != missed], stray]), lookup), db)
    if stop:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            stop_before(patch, stop)
            repairs.repair_late_dates(spark, path, db, START, day(10))
    report = {r["date"]: tuple(r)[1:] for r in repairs.repair_late_dates(spark, path, db, START, day(10)).collect()}
    assert set(report) == {day(2), day(5), day(20)}
    assert report[day(20)] == (1, 0, 0, 0, 0.0, 0.0)
    before, after = report[day(2)][::2], report[day(2)][1::2]
    assert (after[0] - before[0], after[1] - before[1], after[2] - before[2]) == (1, 1, 5.0)
    assert report[day(5)][::2] == (0, 0, 0.0) and report[day(5)][1] == 2
    assert_same_tables(spark, db, whole)
    assert repairs.repair_late_dates(spark, path, db, START, day(10)).count() == 0


def test_only_dates_whose_events_changed_are_built_again(spark, monkeypatch):
    lookup, rows = fx.lookup_frame(spark), base_events()
    db, whole = fresh_database(spark, "repair"), fresh_database(spark, "whole")
    built = []
    monkeypatch.setattr(repairs, "classify", lambda events, lookup: built.append(
        {row[0] for row in events.select("event_date").distinct().collect()}) or classify(events, lookup))
    text = lambda *days: {day(n).strftime("%Y%m%d") for n in days}

    path = write_events(spark, rows)
    jobs.full_backfill(spark, path, lookup, db, START, day(10))
    assert repairs.repair_late_dates(spark, path, db, START, day(10)).count() == 0
    # Late: a new session, and a view that changes no stored row.  Restated: a purchase for another amount.
    late = [fx.event(day(2), 999, "u9", 999, shard="20240109"), fx.event(day(3), 301, "u0", 30, shard="20240109")]
    restated = [(*row[:6], (1.0,), *row[7:]) if row[0] in text(7) and row[6] else row for row in rows]
    path = write_events(spark, restated + late)
    assert {row.date for row in repairs.repair_late_dates(spark, path, db, START, day(10)).collect()} == {day(2), day(7)}
    jobs.full_backfill(spark, path, lookup, whole, START, day(10))
    assert_same_tables(spark, db, whole)
    # A date that a table lost, those of a refresh, and none.
    tables.drop_partitions(spark, f"{db}.geo_daily", "date", [day(1)])
    assert [row.date for row in repairs.repair_late_dates(spark, path, db, START, day(10)).collect()] == [day(1)]
    jobs.refresh_recent(spark, path, db, day(9), days=1)
    assert repairs.repair_late_dates(spark, path, db, START, day(10)).count() == 0
    assert repairs.repair_late_dates(spark, path, db, START, day(10)).count() == 0
    assert built == [text(*range(10)), text(2, 3, 7), text(1), text(8, 9), set()]
    # An edited lookup carried through all dates leaves nothing to check, one that was not leaves all.
    edited = fx.lookup_frame(spark, [(r, c, "North" if c == "Leeds" else t, a, b) for r, c, t, a, b in fx.test_lookup_rows()])
    repairs.relabel_history(edited, db)
    assert repairs.repair_late_dates(spark, path, db, START, day(10)).count() == 0
    jobs.build_region_map(lookup, db)
    assert repairs.repair_late_dates(spark, path, db, START, day(10)).count() == 6
    assert built[5:] == [set(), text(*range(10))]
    assert_same_tables(spark, db, whole)


@pytest.mark.parametrize("stop", [None, "geo_daily"])
def test_relabel_carries_an_edited_lookup_through_history(spark, monkeypatch, stop):
    rows = fx.test_lookup_rows()
    # Leeds gets another region, Nowhere is new, and Bangor in Wales goes.
    edited = [(r, c, "North" if c == "Leeds" else t, a, b) for r, c, t, a, b in rows if (r, c) != ("Wales", "Bangor")]
    edited = fx.lookup_frame(spark, [*edited, ("England", "Nowhere", "East", 52.0, 0.5)])
    path = write_events(spark, base_events())
    db, whole = fresh_database(spark, "relabel"), fresh_database(spark, "whole")
    jobs.full_backfill(spark, path, fx.lookup_frame(spark, rows), db, START, day(10))
    jobs.full_backfill(spark, path, edited, whole, START, day(10))
    with pytest.raises(RepeatedLookupKey):
        repairs.relabel_history(edited.union(edited), db)
    if stop:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            stop_before(patch, stop)
            repairs.relabel_history(edited, db)
    moved = {tuple(r)[:5] for r in repairs.relabel_history(edited, db).collect()}
    assert moved == {("England", "Leeds", "Yorkshire", "North", 6), ("England", "Nowhere", "UK - Other", "East", 4),
                     ("Wales", "Bangor", "Wales", "UK - Other", 5)}
    assert_same_tables(spark, db, whole)
    assert repairs.relabel_history(edited, db).count() == 0
