"""What newly won visitors are worth later on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.dates import date_lit
from regionlens.functions.metrics import MONEY, money_sum


def acquired_visitor_value(classified: DataFrame, start, end, horizon: int = 90) -> DataFrame:
    """Per TV region and channel, the visitors first seen in the period and what followed within ``horizon`` days.

    A visitor belongs to the place and channel of their first session, the
    least numbered one of their first date.  ``returned`` counts those with a
    second session, ``buyers`` those with a purchase.  Sessions without a
    device id have no visitor.

    Sessions are summed up by device and date first, so a device with very many
    sessions is never ordered in one piece.
    """
    # A session id is the device id, a dash and the session's number.
    number = F.expr("cast(substring(session_id, length(user_pseudo_id) + 2) as bigint)")
    known = classified.where(F.col("user_pseudo_id").isNotNull() & (F.col("dt") <= F.date_add(date_lit(end), horizon)))
    days = known.withColumn("number", number).groupBy("user_pseudo_id", "dt").agg(
        F.min(F.struct("number", "tv_region", "channel")).alias("first"),
        F.max("number").alias("last"),
        F.sum("transactions").alias("transactions"),
        F.sum(F.col("revenue").cast(MONEY)).cast(MONEY).alias("revenue"),
    )
    so_far = Window.partitionBy("user_pseudo_id").orderBy("dt")
    days = days.withColumns({"won": F.first("dt").over(so_far), "by": F.first("first").over(so_far)})
    visitors = (
        days.where(F.col("won").between(date_lit(start), date_lit(end)) & (F.datediff("dt", "won") <= horizon))
        .groupBy("user_pseudo_id", "by.tv_region", "by.channel")
        .agg(
            (F.min("first.number") < F.max("last")).alias("returned"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )
    return visitors.groupBy("tv_region", "channel").agg(
        F.count("*").alias("visitors"),
        F.count_if("returned").alias("returned"),
        F.count_if(F.col("transactions") > 0).alias("buyers"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        money_sum("revenue").alias("revenue"),
    ).withColumn("revenue_per_visitor", F.col("revenue") / F.col("visitors"))
