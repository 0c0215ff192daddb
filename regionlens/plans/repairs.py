"""Jobs that put stored history right: late events, and an edited lookup.

Both work out which dates are wrong, report them, and rewrite only those
dates' partitions.  A stopped run can be started again: what it left undone
still differs and is found anew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.context import ensure_checkpoint_dir, stored_copy
from regionlens.functions.geography import HOME_COUNTRY
from regionlens.functions.metrics import money_sum
from regionlens.operators.regions import join_region_map
from regionlens.operators.rollups import classify, geo_channel_daily, geo_daily
from regionlens.plans import event_ledger, jobs
from regionlens.sources import tables
from regionlens.sources.events import scan_event_shards
from regionlens.sources.lookup import prepare_region_map


def differing_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates on which two rollups of the same columns do not hold the same rows."""
    stacked = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    return stacked.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select("date").distinct()


def repair_late_dates(
    spark: SparkSession, events_path: str, db: str, start=jobs.BACKFILL_START, as_of=None
) -> DataFrame:
    """Rebuild the rollup dates that late or restated events, or missed runs, made wrong.

    The events of every shard between ``start`` and the day before ``as_of``
    are compared with the ledger of the last repair.  Sessions are built anew
    only for dates whose events or lookup changed, that other jobs wrote since,
    or that some table lacks or should not have; all dates, if there is no
    ledger yet.  Of these, dates whose rollups differ are rewritten, with their
    sessions and user sketches.  Returns one row per rewritten date with the
    sums of ``geo_daily`` before and after, 0 where it had or has no rows.
    """
    ensure_checkpoint_dir(spark)
    names = jobs.table_names(db)
    start, as_of = jobs._day(start), jobs._day(as_of)
    events = scan_event_shards(spark, events_path, jobs._shard(start), jobs._shard(as_of - _dt.timedelta(days=1)))
    lookup = spark.table(names["tv_region_map"])
    ledger = stored_copy(event_ledger.read_events(events, lookup), "ledger")
    suspects = _suspects(spark, db, ledger)
    changed = events.where(F.col("event_date").isin([jobs._shard(day) for day in suspects]))
    sessions = stored_copy(jobs._published_sessions(classify(changed, lookup)), "repair")
    old_channels = tables.read_table(spark, names["geo_channel_daily"], schemas.GEO_CHANNEL_DAILY_COLUMNS)
    old, old_channels = (frame.where(F.col("date").isin(suspects)) for frame in (jobs._read_geo(spark, db), old_channels))
    new = stored_copy(geo_daily(sessions), "repair")
    wrong = differing_dates(old, new).union(differing_dates(old_channels, geo_channel_daily(sessions))).distinct()

    sides = old.withColumn("_side", F.lit("before")).unionByName(new.withColumn("_side", F.lit("after")))

    def total(metric: str, side: str):
        value = F.when(F.col("_side") == side, F.col(metric)).otherwise(0)
        return (money_sum(value) if metric == "revenue" else F.sum(value).cast("bigint")).alias(f"{metric}_{side}")

    sums = sides.groupBy("date").agg(
        *[total(metric, side) for metric in ("sessions", "transactions", "revenue") for side in ("before", "after")]
    )
    report = wrong.join(sums, "date", "left").fillna(0).checkpoint()
    jobs.rewrite_dates(sessions, db, [row[0] for row in report.select("date").collect()])
    event_ledger.remember(ledger, db)
    return report


def _suspects(spark: SparkSession, db: str, ledger: DataFrame) -> list[_dt.date]:
    """Dates that the stored ledger cannot vouch for, or whose partitions are not those that ``ledger`` asks for."""
    found = {row[0] for row in differing_dates(event_ledger.stored(spark, db), ledger).collect()}
    held = {row[0] for row in ledger.where("sessioned > 0").select("date").distinct().collect()}
    for name in ("sessions", "geo_daily", "geo_channel_daily"):
        found |= held.symmetric_difference(tables.partition_dates(spark, jobs.table_names(db)[name]))
    return sorted(found)


def relabel_history(edited_region_map: DataFrame, db: str) -> DataFrame:
    """Carry an edited lookup through all stored history without reading raw events.

    A repeated (region, city) key fails the job before any table changes.
    Stored sessions of the dates that hold a changed place get their new TV
    regions, and the rollups and user sketches of those dates follow.  Places
    no longer in the lookup become ``UK - Other``.  Returns one row per place
    whose rows in ``geo_daily`` changed, and per label that it had, with the
    sessions and revenue of those rows.
    """
    spark = edited_region_map.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_region_map(edited_region_map)
    edited = stored_copy(edited_region_map, "lookup")
    geo = jobs._read_geo(spark, db).withColumnRenamed("tv_region", "old_tv_region")
    moved = join_region_map(geo, edited).where("tv_region != old_tv_region")
    dates = [row[0] for row in moved.select("date").distinct().collect()]
    report = (
        moved.where(F.col("country") == F.lit(HOME_COUNTRY))
        .groupBy("region", "city", "old_tv_region", F.col("tv_region").alias("new_tv_region"))
        .agg(F.sum("sessions").cast("bigint").alias("sessions"), money_sum("revenue").alias("revenue"))
        .checkpoint()
    )
    before = event_ledger.lookup_version(spark.table(jobs.table_names(db)["tv_region_map"]))
    after = event_ledger.lookup_version(jobs.build_region_map(edited, db))
    if dates:
        stored = jobs._read_sessions(spark, db).where(F.col("dt").isin(dates)).drop("tv_region")
        relabelled = join_region_map(stored, edited).select(*schemas.CLASSIFIED_COLUMNS)
        jobs.rewrite_dates(stored_copy(relabelled, "relabel"), db, dates)
    # What was right under the old lookup is now right under the new one.
    version = F.when(F.col("lookup") == before, F.lit(after)).otherwise(F.col("lookup")).cast("decimal(38,0)")
    event_ledger.remember(stored_copy(event_ledger.stored(spark, db).withColumn("lookup", version), "ledger"), db)
    return report
