"""Channel mix and TV halo reports over ``geo_channel_daily``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.dates import bucket_of, bucket_starts, date_lit, days_between, in_period
from regionlens.functions.geography import is_uk
from regionlens.functions.metrics import CHANNEL_MEASURES, MONEY, RATIOS, check_metric, measure_sum, money_sum

# Channels that respond to TV without a click: the halo is read from these.
HALO_CHANNELS = ["Direct", "Organic Search"]


def channel_mix(channels: DataFrame, metric: str, start, end) -> DataFrame:
    """Weekly value of each channel per TV region and its share of the region's week."""
    check_metric(metric, CHANNEL_MEASURES)
    rows = channels.where(in_period("date", start, end))
    weekly = rows.groupBy(bucket_of("date", "week").alias("week"), "tv_region", "channel").agg(
        measure_sum(metric).alias("value")
    )
    total = F.sum("value").over(Window.partitionBy("week", "tv_region"))
    return weekly.withColumn("share", F.try_divide(F.col("value"), total))


def tv_halo(channels: DataFrame, metric: str, start, end, base_start, base_end) -> DataFrame:
    """Weekly Direct plus Organic Search per UK TV region as an index of its
    daily mean against the daily mean over a base period."""
    check_metric(metric, CHANNEL_MEASURES)
    halo = channels.where(F.col("channel").isin(HALO_CHANNELS) & is_uk("tv_region"))
    now, base = in_period("date", start, end), in_period("date", base_start, base_end)
    relevant = halo.where(now | base)

    def total(condition):
        column = F.when(condition, F.col(metric))
        if metric == "revenue":
            return F.sum(column.cast(MONEY))
        return F.sum(column)

    # Exact sums per (week, region) for the period and per region for the base.
    weekly = relevant.where(now).groupBy(bucket_of("date", "week").alias("week"), "tv_region").agg(
        measure_sum(metric).alias("value")
    )
    base_sums = relevant.groupBy("tv_region").agg(total(base).alias("_base_total"))
    base_days = days_between(base_start, base_end)
    if metric == "revenue":
        base_value = F.round(F.coalesce(F.col("_base_total"), F.lit(0).cast(MONEY)), 2).cast("double")
    else:
        base_value = F.coalesce(F.col("_base_total"), F.lit(0)).cast("double")
    regions = base_sums.withColumn("base_mean", base_value / F.lit(float(base_days))).drop("_base_total")
    grid = regions.select("tv_region", "base_mean", F.explode(bucket_starts(start, end, "week")).alias("week"))
    lo = F.greatest(F.col("week"), date_lit(start))
    hi = F.least(F.date_add(F.col("week"), 6), date_lit(end))
    out = grid.join(weekly, ["week", "tv_region"], "left").select(
        "week",
        "tv_region",
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        (F.datediff(hi, lo) + 1).cast("int").alias("days"),
        "base_mean",
    )
    out = out.withColumn("daily_mean", F.col("value") / F.col("days"))
    return out.select(
        "week", "tv_region", "value", "days", "daily_mean", "base_mean",
        F.try_divide(100 * F.col("daily_mean"), F.col("base_mean")).alias("index"),
    )


def weekly_channel_trend(channels: DataFrame, start, end) -> DataFrame:
    """UK sessions and revenue per week and channel, beside the same days 364 days earlier.

    Every channel seen in either span has a row for every week; missing data
    is 0.
    """
    uk = channels.where(is_uk("tv_region"))
    earlier = uk.withColumn("date", F.date_add("date", 364))
    spans = [frame.where(in_period("date", start, end)).select("date", "channel", "sessions", "revenue", F.lit(prior).alias("prior"))
             for frame, prior in ((uk, False), (earlier, True))]
    rows = spans[0].union(spans[1])

    def total(metric: str, prior: bool):
        return F.sum(F.when(F.col("prior") == prior, F.col(metric).cast(MONEY)).otherwise(0))

    weekly = rows.groupBy(bucket_of("date", "week").alias("week"), "channel").agg(*[
        (F.round(total("revenue", prior), 2).cast("double") if metric == "revenue" else total("sessions", prior).cast("bigint")).alias(
            "prior_" * prior + metric
        )
        for prior in (False, True) for metric in ("sessions", "revenue")
    ])
    grid = rows.select("channel").distinct().withColumn("week", F.explode(bucket_starts(start, end, "week")))
    return grid.join(weekly, ["week", "channel"], "left").fillna(0).select(
        "week", "channel", "sessions", "revenue", "prior_sessions", "prior_revenue"
    )


DIRECT = "Direct"


def credited_channel_revenue(classified: DataFrame, start, end, lookback: int = 90) -> DataFrame:
    """Purchases per TV region and channel, with direct ones credited to an earlier channel.

    A purchase in a direct session goes to the channel of the same user's
    latest earlier session that was not direct, if that is at most
    ``lookback`` days old; otherwise it stays direct.  The ``own_`` columns
    count every purchase under its session's channel.  Sessions without a
    device id keep their own channel.

    Users' days are summed up first and searched one row per day, so a device
    with very many sessions is never ordered in one piece.  ``classified`` is
    read twice and should be a stored table.
    """
    bought = (F.col("dt") >= date_lit(start)) & (F.col("transactions") > 0)
    indirect = F.col("channel") != F.lit(DIRECT)
    # A session id is the device id, a dash and the session's number.
    number = F.expr("cast(substring(session_id, length(user_pseudo_id) + 2) as bigint)")
    rows = classified.where(F.col("dt").between(F.date_sub(date_lit(start), lookback), date_lit(end))).where(bought | indirect)
    rows = rows.select("dt", "user_pseudo_id", number.alias("number"), "tv_region", "channel", "transactions", "revenue")
    days = rows.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", "dt").agg(
        F.max(F.when(indirect, F.struct("number", "channel"))).alias("latest")
    )
    earlier_days = Window.partitionBy("user_pseudo_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.when(F.col("latest").isNotNull(), F.struct("dt", F.col("latest.channel").alias("channel")))
    days = days.withColumn("before", F.last(seen, ignorenulls=True).over(earlier_days))
    days = days.where(F.datediff("dt", "before.dt") <= lookback).select("user_pseudo_id", "dt", F.col("before.channel").alias("before"))
    same_day = Window.partitionBy("user_pseudo_id", "dt").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("today", F.last(F.when(indirect, F.col("channel")), ignorenulls=True).over(same_day))
    rows = rows.where(bought).join(days, ["user_pseudo_id", "dt"], "left")
    credited = F.when(indirect | F.col("user_pseudo_id").isNull(), F.col("channel")).otherwise(
        F.coalesce("today", "before", "channel")
    )
    both = F.array(F.struct(credited.alias("channel"), F.lit(False).alias("own")), F.struct("channel", F.lit(True).alias("own")))
    counted = rows.select("tv_region", F.explode(both).alias("way"), "transactions", "revenue").select(
        "tv_region", "way.*", "transactions", "revenue"
    )

    def total(metric: str, own: bool):
        value = F.when(F.col("own") == F.lit(own), F.col(metric)).otherwise(0)
        return (money_sum(value) if metric == "revenue" else F.sum(value).cast("bigint")).alias("own_" * own + metric)

    return counted.groupBy("tv_region", "channel").agg(
        *[total(metric, own) for own in (False, True) for metric in ("transactions", "revenue")]
    )


def ratio_change_drivers(channels: DataFrame, metric: str, by: str, start, end, earlier_start, earlier_end) -> DataFrame:
    """Why a UK ratio changed between two periods, per channel or TV region (``by``).

    ``rate_effect`` is what a segment's own change of rate did to the whole,
    ``mix_effect`` what its change of share did.  All effects add up to the
    change of the UK ratio.  A segment without traffic in one period has only
    the second; both are NULL if the UK has none in one of them.
    """
    if by not in ("channel", "tv_region"):
        raise ValueError(f"by must be channel or tv_region, not {by!r}")
    check_metric(metric, list(RATIOS))
    periods = {"now": in_period("date", start, end), "before": in_period("date", earlier_start, earlier_end)}
    rows = channels.where(is_uk("tv_region") & (periods["now"] | periods["before"]))
    sums = []
    for period, inside in periods.items():
        for part, measure in zip("nd", RATIOS[metric]):
            value = F.when(inside, F.col(measure)).otherwise(0)
            total = money_sum(value) if measure == "revenue" else F.sum(value).cast("double")
            sums.append(F.coalesce(total, F.lit(0.0)).alias(f"{part}_{period}"))
    segments = rows.groupBy(F.col(by).alias("segment")).agg(*sums)
    whole = Window.partitionBy()
    for name in ("n_now", "d_now", "n_before", "d_before"):
        segments = segments.withColumn(f"all_{name}", F.sum(name).over(whole))
    part = {
        period: {
            "rate": F.try_divide(F.col(f"n_{period}"), F.col(f"d_{period}")),
            "share": F.try_divide(F.col(f"d_{period}"), F.col(f"all_d_{period}")),
            "given": F.try_divide(F.col(f"n_{period}"), F.col(f"all_d_{period}")),
            "whole": F.try_divide(F.col(f"all_n_{period}"), F.col(f"all_d_{period}")),
        }
        for period in periods
    }
    change = lambda name: part["now"][name] - part["before"][name]
    mean = lambda name: (part["now"][name] + part["before"][name]) / 2
    rate_effect = F.when(mean("share").isNotNull(), F.coalesce(mean("share") * change("rate"), F.lit(0.0)))
    mix_effect = change("given") - change("share") * mean("whole") - rate_effect
    return segments.select(
        "segment",
        part["before"]["share"].alias("previous_share"), part["now"]["share"].alias("share"),
        part["before"]["rate"].alias("previous_rate"), part["now"]["rate"].alias("rate"),
        F.round(mix_effect, 9).alias("mix_effect"), F.round(rate_effect, 9).alias("rate_effect"),
    )
