"""Classified sessions and the two daily rollups.

``classify`` is the shared subplan: flatten, sessionize, label TV region and
channel.  Jobs materialize it once and derive both rollups from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.functions import channels
from regionlens.functions.geography import HOME_COUNTRY
from regionlens.functions.metrics import money_sum
from regionlens.operators.events import flatten_events
from regionlens.operators.regions import join_region_map
from regionlens.operators.sessions import sessionize


def classify(events: DataFrame, region_map: DataFrame, home: str = HOME_COUNTRY, on_repeat: str = "fail") -> DataFrame:
    """Raw events to one labelled row per (dt, session_id); revenue is an exact decimal."""
    sessions = sessionize(flatten_events(events, on_repeat))
    labelled = join_region_map(sessions, region_map, home)
    return labelled.withColumn("channel", channels.channel(F.col("ts"))).select(*schemas.CLASSIFIED_COLUMNS)


def classified_sessions(events: DataFrame, region_map: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Classified sessions with revenue as double, the published table."""
    return classify(events, region_map, home).withColumn("revenue", F.col("revenue").cast("double"))


def channel_of_sessions(sessions: DataFrame) -> DataFrame:
    """(dt, session_id, channel) for sessionized rows."""
    return sessions.select("dt", "session_id", channels.channel(F.col("ts")).alias("channel"))


def _rollup(classified: DataFrame, keys: list, with_new_users: bool) -> DataFrame:
    # Rows are unique per (dt, session_id) and dt is a key, so counting
    # non-NULL session ids is the distinct count without a distinct aggregate;
    # only users needs one, which Spark plans without an Expand.
    aggs = [
        F.count("session_id").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
    ]
    if with_new_users:
        aggs.append(F.coalesce(F.sum("is_new_user"), F.lit(0)).cast("bigint").alias("new_users"))
    aggs += [
        F.coalesce(F.sum("engaged"), F.lit(0)).cast("bigint").alias("engaged_sessions"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        money_sum("revenue").alias("revenue"),
    ]
    return classified.groupBy(*keys).agg(*aggs)


def geo_daily(classified: DataFrame) -> DataFrame:
    """Sessions, users, new users, engaged sessions, transactions and revenue by
    date, country, region, city and TV region.

    ``users`` is distinct only within a row.  Revenue is the exact sum of
    session revenue rounded half away from zero to 2 places.
    """
    keys = [F.col("dt").alias("date"), "country", "region", "city", "tv_region"]
    return _rollup(classified, keys, True).select(*schemas.GEO_DAILY_COLUMNS)


def geo_daily_users(classified: DataFrame) -> DataFrame:
    """The distinct users of each ``geo_daily`` row, without its other measures."""
    keys = ["country", "region", "city", "tv_region"]
    return classified.groupBy(F.col("dt").alias("date"), *keys).agg(F.count_distinct("user_pseudo_id").alias("users"))


def geo_channel_daily(classified: DataFrame) -> DataFrame:
    """The same measures (no new users) by date, TV region and channel."""
    keys = [F.col("dt").alias("date"), "tv_region", "channel"]
    return _rollup(classified, keys, False).select(*schemas.GEO_CHANNEL_DAILY_COLUMNS)
