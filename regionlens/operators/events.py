"""Event-level steps: flattening, parameter access, session keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.params import event_param, event_param_text, has_int_param

SESSION_ID_KEY = "ga_session_id"
ENGAGED_KEY = "session_engaged"


def flatten_events(events: DataFrame, on_repeat: str = "fail", shard: bool = False) -> DataFrame:
    """One flat row per raw event with the fields the sessions need.

    ``dt`` parses ``event_date`` as yyyyMMdd; ``sid`` is the integer slot of
    ``ga_session_id``; ``engaged`` is the text of ``session_engaged`` (string
    slot first).  NULL structs or parameter lists give NULL fields.  ``shard``
    adds the delivery that held the event.
    """
    return events.select(
        F.to_date("event_date", "yyyyMMdd").alias("dt"),
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        event_param("event_params", SESSION_ID_KEY, "int_value", on_repeat).alias("sid"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        event_param_text("event_params", ENGAGED_KEY, on_repeat).alias("engaged"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.col("collected_traffic_source.manual_source").alias("src"),
        F.col("collected_traffic_source.manual_medium").alias("med"),
        F.col("collected_traffic_source.gclid").alias("gclid"),
        *["shard"] * shard,
    )


def event_params_frame(events: DataFrame, on_repeat: str = "fail") -> DataFrame:
    """Session id, session number and page location of each event."""
    return events.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        event_param("event_params", "ga_session_id", "int_value", on_repeat).alias("ga_session_id"),
        event_param("event_params", "ga_session_number", "int_value", on_repeat).alias("ga_session_number"),
        event_param("event_params", "page_location", "string_value", on_repeat).alias("page_location"),
    )


def engaged_text_frame(events: DataFrame, on_repeat: str = "fail") -> DataFrame:
    """The ``session_engaged`` text of each event and whether it reads as engaged."""
    text = event_param_text("event_params", ENGAGED_KEY, on_repeat)
    return events.select("event_timestamp", "user_pseudo_id", text.alias("engaged_text")).withColumn(
        "is_engaged", F.when(F.col("engaged_text") == "1", F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    )


def drop_sessionless(events: DataFrame) -> DataFrame:
    """Raw events with a ``ga_session_id`` entry holding an integer, all columns
    unchanged; a session id given only as text does not count."""
    return events.where(has_int_param("event_params", SESSION_ID_KEY))


def session_key(user: Column | str, sid: Column | str) -> Column:
    """``<user>-<sid>``; NULL when the user is NULL (no stand-in id)."""
    user = F.col(user) if isinstance(user, str) else user
    sid = F.col(sid) if isinstance(sid, str) else sid
    return F.concat(user, F.lit("-"), sid.cast("string"))


def session_keys(events: DataFrame, on_repeat: str = "fail") -> DataFrame:
    """The session key of every sessioned event."""
    flat = flatten_events(events, on_repeat).where(F.col("sid").isNotNull())
    return flat.select(
        "dt", "event_timestamp", "user_pseudo_id", "sid",
        session_key("user_pseudo_id", "sid").alias("session_id"),
    )
