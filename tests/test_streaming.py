"""Streaming maintenance equals the batch result, across restarts and replays."""

import tempfile


from regionlens import schemas
from regionlens.context import fresh_database
from regionlens.operators.rollups import classify, geo_channel_daily, geo_daily
from regionlens.plans import jobs
from regionlens.sources import tables
from regionlens.streaming import sessions as stream
from tests import fixtures as fx
from tests.helpers import assert_same_rows
from tests.test_jobs import base_events, day


def _land(spark, rows, landing):
    fx.events_frame(spark, rows).repartition("shard").write.mode("append").partitionBy("shard").parquet(landing)


def test_restart_and_late_rows(spark):
    rows = base_events()
    # A late event in a later shard changes an early session's place and touch.
    rows.append(fx.event(day(1), 101 - 0.5, "u1", 11, "view", (fx.UK, "Wales", "Zzz"), touch=("fb", "paid", None),
                         shard=day(9).strftime("%Y%m%d")))
    rows.append(rows[0])  # a repeated row counts twice
    folder = tempfile.mkdtemp(prefix="regionlens-stream-")
    landing, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    db = fresh_database(spark, "streamtest")
    jobs.build_region_map(fx.lookup_frame(spark), db)
    early = [r for r in rows if r[8] <= day(4).strftime("%Y%m%d")]
    late = [r for r in rows if r[8] > day(4).strftime("%Y%m%d")]
    _land(spark, early, landing)
    stream.start(spark, landing, db, checkpoint, files_per_trigger=2).awaitTermination()
    _land(spark, late, landing)
    stream.start(spark, landing, db, checkpoint, files_per_trigger=3).awaitTermination()
    expected = geo_daily(classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))).collect()
    got = tables.read_table(spark, f"{db}.geo_daily", schemas.GEO_DAILY_COLUMNS).collect()
    assert_same_rows(got, expected, "streamed geo_daily")


def test_replayed_batch_counts_once(spark):
    rows = base_events()
    db = fresh_database(spark, "replay")
    jobs.build_region_map(fx.lookup_frame(spark), db)
    first, second = fx.events_frame(spark, rows[:10]), fx.events_frame(spark, rows[10:])
    stream.upsert_batch(first, 0, db)
    stream.upsert_batch(second, 1, db)
    stream.upsert_batch(second, 1, db)
    expected = geo_daily(classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))).collect()
    got = tables.read_table(spark, f"{db}.geo_daily", schemas.GEO_DAILY_COLUMNS).collect()
    assert_same_rows(got, expected, "replayed")


def test_new_checkpoint_starts_from_an_empty_state(spark):
    rows = base_events()
    folder = tempfile.mkdtemp(prefix="regionlens-stream-")
    db = fresh_database(spark, "newcheckpoint")
    jobs.build_region_map(fx.lookup_frame(spark), db)
    _land(spark, rows, f"{folder}/landing")
    for checkpoint in ("first", "second"):
        stream.start(spark, f"{folder}/landing", db, f"{folder}/{checkpoint}", files_per_trigger=4).awaitTermination()
    classified = classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))
    got = tables.read_table(spark, f"{db}.geo_daily", schemas.GEO_DAILY_COLUMNS).collect()
    assert_same_rows(got, geo_daily(classified).collect(), "after a new checkpoint")
    channels = tables.read_table(spark, f"{db}.geo_channel_daily", schemas.GEO_CHANNEL_DAILY_COLUMNS).collect()
    assert_same_rows(channels, geo_channel_daily(classified).collect(), "channels")
    assert spark.table(f"{db}.session_state").select("query").distinct().count() == 1


def test_runs_hold_every_batch_once_and_stay_few():
    for batch in range(1100):
        runs = stream.runs_before(batch)
        assert [n for level, first in runs for n in range(first, first + stream.FAN**level)] == list(range(batch))
        assert len(runs) <= 4 * (stream.FAN - 1)


def test_merged_state_equals_batch_tables(spark, monkeypatch):
    monkeypatch.setattr(stream, "FAN", 2)
    rows = base_events()
    db = fresh_database(spark, "merged")
    jobs.build_region_map(fx.lookup_frame(spark), db)
    # Every batch holds events of the same dates; the one that merges two levels runs twice.
    for batch in (0, 1, 2, 3, 4, 4, 5):
        stream.upsert_batch(fx.events_frame(spark, rows[batch::6]), batch, db)
    classified = classify(fx.events_frame(spark, rows), fx.lookup_frame(spark))
    for name, columns, expected in (
        ("geo_daily", schemas.GEO_DAILY_COLUMNS, geo_daily(classified)),
        ("geo_channel_daily", schemas.GEO_CHANNEL_DAILY_COLUMNS, geo_channel_daily(classified)),
        ("sessions", schemas.CLASSIFIED_COLUMNS, classified),
    ):
        assert_same_rows(tables.read_table(spark, f"{db}.{name}", columns).collect(), expected.collect(), name)
    runs = {tuple(row) for row in spark.table(f"{db}.session_state").select("level", "batch").distinct().collect()}
    assert runs == {(2, 0), (0, 4), (0, 5)}
