"""TV region labels from the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.geography import HOME_COUNTRY, tv_region_label
from regionlens.sources.lookup import maybe_broadcast, prepare_region_map


def join_region_map(sessions: DataFrame, region_map: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Sessions with ``tv_region``; the raw lookup is cleaned and validated first.

    The join is a left equi-join on exact (region, city) with the country test
    in the join condition, so sessions abroad survive unmatched.  The lookup is
    broadcast when its proven row count allows, so the session side is never
    shuffled for it.
    """
    lookup, rows = prepare_region_map(region_map)
    m = lookup.select(
        F.col("region").alias("_map_region"),
        F.col("city").alias("_map_city"),
        F.col("tv_region").alias("_map_tv_region"),
    )
    joined = sessions.join(
        maybe_broadcast(m, rows),
        (F.col("country") == F.lit(home))
        & (F.col("region") == F.col("_map_region"))
        & (F.col("city") == F.col("_map_city")),
        "left",
    )
    return joined.withColumn(
        "tv_region", tv_region_label(F.col("country"), F.col("_map_tv_region"), home)
    ).drop("_map_region", "_map_city", "_map_tv_region")
