"""Deliveries landing in the raw event table, and devices erased from all tables; all rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.context import fresh_database, fresh_location, stored_copy
from regionlens.plans import jobs, raw_events
from regionlens.sources import tables
from tests import fixtures as fx
from tests.helpers import assert_same_rows
from tests.test_jobs import START, base_events, day, write_events
from tests.test_repairs import assert_same_tables

COLUMNS = schemas.WEB_EVENTS.names


def deliver(spark, tmp_path, lines_by_shard):
    """Each shard's lines as a folder of its own."""
    for shard, lines in lines_by_shard.items():
        (tmp_path / shard).mkdir(parents=True)
        (tmp_path / shard / "part-0.json").write_text("".join(line + "\n" for line in lines))
    return str(tmp_path)


def as_lines(spark, rows):
    frame = fx.events_frame(spark, rows).drop("shard")
    return [row[0] for row in frame.select(F.to_json(F.struct(*frame.columns))).collect()]


def store(spark, rows, db):
    tables.replace_partitioned_table(fx.events_frame(spark, rows), raw_events.raw_table(db), raw_events.CLUSTER, "shard")


def raw_rows(spark, db):
    return spark.table(raw_events.raw_table(db)).select(*COLUMNS).collect()


def test_a_delivery_replaces_its_shard(spark, tmp_path, monkeypatch):
    db = fresh_database(spark, "ingest")
    first, second, third = (
        [fx.event(day(n), t, f"u{t}", 1, revenue=t / 3, touch=(None, "x", None), engaged=("si", "1", 1)) for t in range(3)]
        for n in range(3)
    )
    late = fx.event(day(0), 9, None, geo=None, shard=second[0][-1])
    store(spark, first + second[:2] + third, db)
    shards = [rows[0][-1] for rows in (first, second, third)]
    broken = as_lines(spark, second)[0][:40]
    wanted = [*second, second[0], late]
    path = deliver(spark, tmp_path, {
        shards[0]: reversed(as_lines(spark, first)), shards[1]: [*as_lines(spark, wanted), broken], shards[2]: ["no event"],
    })
    written, write = [], tables.overwrite_partitions
    monkeypatch.setattr(tables, "overwrite_partitions", lambda df, table, *rest, **kw: (written.append(table), write(df, table, *rest, **kw)))
    text = second[0][0]
    report = sorted(map(tuple, raw_events.ingest_deliveries(spark, path, db).collect()))
    assert report == [(shards[1], first[0][0], 0, 1), (shards[1], text, 2, 4), (shards[2], third[0][0], 3, 0)]
    expected = fx.events_frame(spark, first + wanted).collect()
    assert_same_rows(raw_rows(spark, db), expected, "raw events")
    rejected = spark.table(raw_events.rejected_table(db))
    assert sorted(map(tuple, rejected.select("shard", "line").collect())) == [(shards[1], broken), (shards[2], "no event")]
    written.clear()
    assert raw_events.ingest_deliveries(spark, path, db).count() == 0
    assert raw_events.raw_table(db) not in written and rejected.count() == 2
    assert_same_rows(raw_rows(spark, db), expected, "raw events")


def test_no_writer_gets_a_large_shard_whole(spark, monkeypatch):
    monkeypatch.setattr(tables, "WRITER_ROWS", 1000, raising=False)
    table = raw_events.rejected_table(fresh_database(spark, "writers"))
    # One file, which one task reads.
    rows = stored_copy(spark.range(0, 20_000, 1, 1).select(F.col("id").cast("string").alias("line"), F.lit("20240101").alias("shard")))
    tables.ensure_table(rows, table, ["shard"])
    raw_events._replace_shards(rows, table, ["20240101"], ["line"])
    written = [row["count"] for row in spark.table(table).groupBy(F.input_file_name()).count().collect()]
    assert max(written) < 2500 and sum(written) == spark.table(table).distinct().count() == 20_000


def test_which_lines_hold_an_event(spark, tmp_path):
    good = {"event_date": "20240101", "event_timestamp": 5, "event_name": "view"}
    valid = [good, good | {"geo": None, "event_params": [], "more": [1]}, good | {"ecommerce": {"purchase_revenue": 5}},
             good | {"event_params": [{"key": "k", "value": {"int_value": 1}}, None]}]
    wrong = [good | {"event_name": 5}, good | {"event_timestamp": "5"}, good | {"event_timestamp": 5.5}, good | {"geo": "UK"},
             good | {"event_params": [{"key": 1}]}, good | {"event_params": {}}, good | {"event_name": None}, {}, [good], 5]
    text = json.dumps(good)
    broken = ["", text[:-1], text + text, f"{text},{text}", text + " x", text.replace('"', "'")]
    path = deliver(spark, tmp_path, {"a": map(json.dumps, valid), "b": [*map(json.dumps, wrong), *broken]})
    read = raw_events.read_deliveries(spark, path)
    assert {tuple(r) for r in read.groupBy("shard", F.isnull("event")).count().collect()} == {
        ("a", False, len(valid)), ("b", True, len(wrong) + len(broken)),
    }
    assert read.where("event.ecommerce.purchase_revenue = 5").count() == 1


@pytest.mark.parametrize("stop", [None, "sessions", "geo_daily", "raw_events"])
def test_erased_devices_leave_nothing(spark, monkeypatch, stop):
    lookup = fx.lookup_frame(spark)
    only = fx.event(day(11), 1, "gone", 5, "purchase", revenue=2.5)
    rows = base_events() + [only, fx.event(day(3), 7, "gone", None, shard="20240109"), fx.event(day(4), 7, None, 3)]
    db, whole = fresh_database(spark, "erase"), fresh_database(spark, "whole")
    jobs.full_backfill(spark, write_events(spark, rows), lookup, db, START, day(20))
    store(spark, rows, db)
    jobs.update_user_bitmaps(spark, db)
    rest = [row for row in rows if row[3] != "gone"]
    jobs.full_backfill(spark, write_events(spark, rest), lookup, whole, START, day(20))
    devices = spark.createDataFrame([("gone",), ("gone",), (None,), ("GONE",)], "user_pseudo_id string")
    if stop:
        write = tables.overwrite_partitions

        def failing(df, name, *args, **kwargs):
            if name.endswith(f".{stop}"):
                raise RuntimeError("stopped")
            write(df, name, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(tables, "overwrite_partitions", failing)
            raw_events.erase_devices(devices, db)
    report = sorted(map(tuple, raw_events.erase_devices(devices, db).collect()))
    if stop in (None, "sessions"):
        assert report == [(day(3), 1, 0, 0.0), (day(11), 1, 1, 2.5)]
    assert_same_tables(spark, db, whole)
    assert_same_rows(raw_rows(spark, db), fx.events_frame(spark, rest).collect(), "raw events")
    assert spark.table(f"{db}.user_numbers").where("user_pseudo_id = 'gone'").count() == 0
    assert_same_rows(
        jobs.exact_users_by_bitmap(spark, db, day(0), day(12)).collect(), jobs.exact_users(spark, whole, day(0), day(12)).collect(), "users"
    )
    assert raw_events.erase_devices(devices, db).count() == 0
