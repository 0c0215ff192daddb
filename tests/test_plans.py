"""Physical plans: pruned scans, a broadcast lookup, no Python in the hot path."""

from regionlens.plans import runs
from regionlens.sources.events import scan_event_shards


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_range_is_pushed_to_the_scan(spark, sf001):
    df = scan_event_shards(spark, f"{sf001}/web_events.parquet", "20240501", "20240531")
    plan = _plan(df)
    assert "PushedFilters" in plan and "shard" in plan.split("PushedFilters")[1][:300]


def test_rollup_plan(spark, sf001):
    plan = _plan(runs.geo_daily(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan


def test_scan_reads_only_needed_fields(spark, sf001):
    plan = _plan(runs.late_arrivals(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "event_params" not in schema and "geo" not in schema


def test_shard_folders_are_pruned(spark, tmp_path):
    from tests import fixtures as fx

    rows = [fx.event(fx.D1, i, "u", 1, shard=f"202404{i:02d}") for i in range(1, 9)]
    path = str(tmp_path / "events")
    fx.events_frame(spark, rows).write.partitionBy("shard").parquet(path)
    df = scan_event_shards(spark, path, "20240403", "20240405")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "shard" in plan.split("PartitionFilters")[1][:300]
    assert df.count() == 3


def test_sessions_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(runs.sessionize(spark, sf001))
    exchange = plan.index("Exchange")
    assert "partial_max" in plan[exchange:] or "partial_count" in plan[exchange:]


def test_raw_events_are_hashed_not_sorted(spark):
    from regionlens.operators.events import flatten_events
    from regionlens.operators.sessions import first_touch, sessionize
    from tests import fixtures as fx

    flat = flatten_events(fx.events_frame(spark, [fx.event(fx.D1, 1, "u", 1)]))
    for sessions in (sessionize(flat), first_touch(flat)):
        steps = [line.strip(" +-:*()0123456789") for line in _plan(sessions).splitlines()]
        # The plan lists the scan last: what stands nearest to it gets every event.
        nearest = [step for step in steps if step.startswith(("HashAggregate", "SortAggregate", "Sort "))][-1]
        assert nearest.startswith("HashAggregate")


def test_writers_of_a_large_date_follow_its_size(spark):
    from pyspark.sql import functions as F
    from regionlens.sources.tables import layout

    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(0, 200_000, 1, 16).select(F.lit("2025-01-01").cast("date").alias("dt"), F.sha2(F.col("id").cast("string"), 256).alias("key"))
        writers = layout(rows, "dt", ["key"]).groupBy(F.spark_partition_id().alias("writer")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(writers) > 8 and sum(row["count"] for row in writers) == 200_000
