"""Raw event shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas


def read_web_events(spark: SparkSession, path: str) -> DataFrame:
    """All raw events under ``path`` with the declared nested schema.

    The path may be one Parquet file or a folder partitioned by ``shard``; the
    declared schema keeps ``shard`` as text either way, so a range test on it
    becomes a partition filter (folder) or a pushed row-group filter (file).
    """
    return spark.read.schema(schemas.WEB_EVENTS).parquet(path)


def scan_event_shards(
    spark: SparkSession, path: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Events of every daily shard whose yyyyMMdd suffix lies in ``[start, end]``.

    Bounds are compared as text and either may be omitted.  ``event_date`` is
    not filtered: a late row comes with the shard that delivered it, and
    repeated rows stay repeated.
    """
    events = read_web_events(spark, path)
    return filter_shards(events, start, end)


def filter_shards(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep rows whose ``shard`` text lies in the inclusive range."""
    if start is not None:
        events = events.where(F.col("shard") >= F.lit(start))
    if end is not None:
        events = events.where(F.col("shard") <= F.lit(end))
    return events
