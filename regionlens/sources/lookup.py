"""The hand-edited city to TV region lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas

# Lookups up to this many rows are broadcast to the session join; a larger one
# falls back to a shuffled join.  The hand-kept list has a couple of hundred.
BROADCAST_ROW_LIMIT = 500_000


class RepeatedLookupKey(ValueError):
    """Two lookup rows share (region, city), which would double count sessions."""


def read_region_map(spark: SparkSession, path: str) -> DataFrame:
    """The lookup rows as stored, with the declared schema."""
    return spark.read.schema(schemas.REGION_MAP).parquet(path)


def clean_region_map(region_map: DataFrame) -> DataFrame:
    """Typed lookup: double quotes removed from city names, nothing else changed."""
    return region_map.select(
        F.col("region").cast("string").alias("region"),
        F.translate(F.col("city").cast("string"), '"', "").alias("city"),
        F.col("tv_region").cast("string").alias("tv_region"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
    )


def prepare_region_map(region_map: DataFrame) -> tuple[DataFrame, int]:
    """Clean the lookup and prove it usable: unique keys and a known row count.

    One small aggregate over the lookup gives both its size (which decides
    whether it may be broadcast) and the largest key multiplicity.
    """
    cleaned = clean_region_map(region_map)
    stats = (
        cleaned.groupBy("region", "city")
        .count()
        .agg(F.sum("count").alias("rows"), F.max("count").alias("most"))
        .first()
    )
    rows = int(stats["rows"] or 0)
    if (stats["most"] or 0) > 1:
        repeated = (
            cleaned.groupBy("region", "city").count().where("count > 1")
            .orderBy("region", "city").limit(5).collect()
        )
        keys = ", ".join(f"({r['region']!r}, {r['city']!r})" for r in repeated)
        raise RepeatedLookupKey(f"lookup repeats (region, city) keys: {keys}")
    return cleaned, rows


def maybe_broadcast(frame: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only for a side whose row count is known to be small."""
    return F.broadcast(frame) if rows <= limit else frame
