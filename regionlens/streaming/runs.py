"""Streaming queries as functions of ``(spark, data_dir)``.

The raw events are landed below the shared folder as one folder per shard,
in shard order, the way the daily delivery fills a bucket; the stream then
consumes them a trigger's worth of files per micro-batch until none are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.context import fresh_database, fresh_location
from regionlens.plans import jobs, runs
from regionlens.sources import tables
from regionlens.streaming import sessions as stream

FILES_PER_TRIGGER = 160


def land_shards(spark: SparkSession, data_dir: str, landing: str, shards_per_write: int = FILES_PER_TRIGGER) -> None:
    """Copy the events below ``landing`` as ``shard=<yyyyMMdd>`` folders, in shard order: consecutive slices of shards per write, so
    file arrival order follows shard order across micro-batches."""
    events = runs.web_events(spark, data_dir)
    shards = sorted(r[0] for r in events.select("shard").distinct().collect())
    for i in range(0, len(shards), shards_per_write):
        lo, hi = shards[i], shards[min(i + shards_per_write, len(shards)) - 1]
        part = events.where(F.col("shard").between(lo, hi))
        part.repartitionByRange("shard", "event_timestamp").write.mode("append").partitionBy("shard").parquet(landing)


def _run(spark: SparkSession, data_dir: str, sketches: bool = False) -> str:
    db = fresh_database(spark, "stream")
    jobs.build_region_map(runs.region_map(spark, data_dir), db)
    landing = fresh_location(spark, "landing")
    land_shards(spark, data_dir, landing)
    checkpoint = fresh_location(spark, "stream-checkpoint")
    query = stream.start(spark, landing, db, checkpoint, FILES_PER_TRIGGER, True, sketches)
    query.awaitTermination()
    return db


def streaming_classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _run(spark, data_dir)
    return tables.read_table(spark, stream.stream_tables(db)["sessions"], schemas.CLASSIFIED_COLUMNS)


def streaming_geo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _run(spark, data_dir)
    return tables.read_table(spark, stream.stream_tables(db)["geo_daily"], schemas.GEO_DAILY_COLUMNS)


def streaming_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _run(spark, data_dir)
    return tables.read_table(spark, stream.stream_tables(db)["geo_channel_daily"], schemas.GEO_CHANNEL_DAILY_COLUMNS)


def streaming_approx_users(spark: SparkSession, data_dir: str) -> DataFrame:
    db = _run(spark, data_dir, sketches=True)
    return stream.approx_daily_users(spark, db)
