"""One row per (date, session) from flat events.

Sessions come from the upstream session id, not from inactivity gaps, and a
session crossing midnight becomes one row per date.  Every aggregate keeps a
constant-size state (max, min, count, sum), so the grouping does its partial
aggregation before the shuffle; the one group holding all events of a day
without a device id therefore stays cheap however large it is.

Spark sorts the rows of a task to find the greatest or least of texts, but
hashes them where only numbers are aggregated.  So events that agree in all
texts are first summed up to one row, and only these few rows are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.geography import NOT_SET
from regionlens.functions.metrics import MONEY
from regionlens.operators.events import session_key

PURCHASE = "purchase"
FIRST_VISIT = "first_visit"


TOUCH = ["src", "med", "gclid"]


def _flag(condition: Column) -> Column:
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _first_time() -> Column:
    """The earliest timestamp of a group; NULL, which sorts first, if some event has none."""
    time = F.col("event_timestamp")
    return F.when(~F.bool_or(time.isNull()), F.min(time))


def _touch_at(time: str) -> Column:
    """What the first touch is the least of: touches with their time, NULL without any.

    Ties on the timestamp break on (src, med, gclid) with NULL first, which is
    the ordering ``min`` applies to a struct.
    """
    has_touch = F.col("src").isNotNull() | F.col("med").isNotNull() | F.col("gclid").isNotNull()
    return F.when(has_touch, F.struct(F.col(time).alias("event_timestamp"), *TOUCH))


def _touch_struct(earliest: Column) -> Column:
    return F.when(
        earliest.isNotNull(),
        F.struct(earliest["src"].alias("src"), earliest["med"].alias("med"), earliest["gclid"].alias("gclid")),
    )


def sessioned(flat: DataFrame) -> DataFrame:
    """Sessioned flat events with their session key."""
    return flat.where(F.col("sid").isNotNull()).withColumn(
        "session_id", session_key("user_pseudo_id", "sid")
    )


def _by_session(flat: DataFrame) -> DataFrame:
    """Sessioned flat events, of which those without a device id share one ``sid``, NULL."""
    return flat.where(F.col("sid").isNotNull()).withColumn("sid", F.when(F.col("user_pseudo_id").isNotNull(), F.col("sid")))


def session_partials(flat: DataFrame) -> DataFrame:
    """Mergeable per-(dt, session_id) partial aggregates of flat events.

    Partials of the same session from different event sets merge with
    ``merge_partials`` (max, sum, min), so sessions can be built in pieces,
    for example as late events arrive in a stream.
    """
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    places = {f"{name}_best": F.when(F.col(name) != F.lit(NOT_SET), F.col(name)) for name in ("country", "region", "city")}
    alike = _by_session(flat).withColumns(places).groupBy("dt", "user_pseudo_id", "sid", *places, *TOUCH).agg(
        _flag(F.col("engaged") == F.lit("1")).alias("engaged"),
        _flag(F.col("event_name") == F.lit(FIRST_VISIT)).alias("is_new_user"),
        F.count_if(is_purchase).cast("bigint").alias("transactions"),
        F.sum(F.when(is_purchase, F.col("purchase_revenue").cast(MONEY))).cast(MONEY).alias("revenue"),
        _first_time().alias("first_time"),
    )
    keyed = alike.withColumn("session_id", session_key("user_pseudo_id", "sid"))
    return merge_partials(keyed.withColumn("touch", _touch_at("first_time")))


PARTIAL_COLUMNS = [
    "dt", "session_id", "user_pseudo_id", "country_best", "region_best", "city_best",
    "engaged", "is_new_user", "transactions", "revenue", "touch",
]


def merge_partials(partials: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Combine partial rows of the same (dt, session_id) into one."""
    return partials.groupBy("dt", "session_id").agg(
        F.max("user_pseudo_id").alias("user_pseudo_id"),
        F.max("country_best").alias("country_best"),
        F.max("region_best").alias("region_best"),
        F.max("city_best").alias("city_best"),
        F.max("engaged").alias("engaged"),
        F.max("is_new_user").alias("is_new_user"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("touch").alias("touch"),
        *(extra or []),
    )


def finish_sessions(partials: DataFrame) -> DataFrame:
    """Sessions from merged partials: ``(not set)`` where no place was seen,
    revenue 0 without purchases, the first touch without its timestamp."""
    return partials.select(
        "dt", "session_id", "user_pseudo_id",
        F.coalesce("country_best", F.lit(NOT_SET)).alias("country"),
        F.coalesce("region_best", F.lit(NOT_SET)).alias("region"),
        F.coalesce("city_best", F.lit(NOT_SET)).alias("city"),
        "engaged", "is_new_user", "transactions",
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        _touch_struct(F.col("touch")).alias("ts"),
    )


def sessionize(flat: DataFrame) -> DataFrame:
    """Sessions from ``flatten_events`` output; revenue stays an exact decimal.

    Geography fields are resolved separately (greatest value other than
    ``(not set)``), engagement and new-user flags are "any event", purchases
    and their revenue are counted per event, and the first touch comes whole
    from one event.
    """
    return finish_sessions(session_partials(flat))


def first_touch(flat: DataFrame) -> DataFrame:
    """Per (date, session): the first touch struct, or NULL without any touch."""
    alike = _by_session(flat).groupBy("dt", "user_pseudo_id", "sid", *TOUCH).agg(_first_time().alias("first_time"))
    grouped = alike.groupBy("dt", session_key("user_pseudo_id", "sid").alias("session_id")).agg(F.min(_touch_at("first_time")).alias("_touch"))
    return grouped.select("dt", "session_id", _touch_struct(F.col("_touch")).alias("ts"))


def with_double_revenue(sessions: DataFrame) -> DataFrame:
    """Sessions with revenue as double, the published type."""
    return sessions.withColumn("revenue", F.col("revenue").cast("double"))
