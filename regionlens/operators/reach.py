"""Distinct users over periods: exact from sessions, approximate from sketches.

Daily rollup rows count a user once per row, so summing them over-counts.
Exact period counts need the session rows, or per-day bitmaps of numbered users;
approximate ones merge per-day HyperLogLog sketches, which stay small.  Bitmaps
and sketches can be merged for any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.dates import in_period
from regionlens.functions.geography import NOT_SET, is_uk

# log2 of the sketch register count: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14
UK_TOTAL = "UK"


def _with_uk(frame: DataFrame) -> DataFrame:
    """Each row under its TV region, and once more under ``UK`` when it is a UK row."""
    labels = F.array(F.col("tv_region"), F.when(is_uk("tv_region"), F.lit(UK_TOTAL)))
    return frame.withColumn("_label", F.explode(F.filter(labels, lambda x: x.isNotNull())))


def exact_period_users(classified: DataFrame, geo: DataFrame, start, end) -> DataFrame:
    """Exact distinct users and sessions per TV region and for the UK, beside the
    over-counting sum of daily rollup users."""
    rows = _with_uk(classified.where(in_period("dt", start, end)))
    exact = rows.groupBy(F.col("_label").alias("tv_region")).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        # (dt, session_id) is unique per session row, so counting ids is distinct.
        F.count("session_id").alias("sessions"),
    )
    summed = _with_uk(geo.where(in_period("date", start, end))).groupBy(
        F.col("_label").alias("tv_region")
    ).agg(F.sum("users").cast("bigint").alias("summed_users"))
    return exact.join(summed, "tv_region", "left").select(
        "tv_region", "users", "sessions", F.coalesce("summed_users", F.lit(0)).cast("bigint").alias("summed_users")
    )


def daily_user_sketches(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One HyperLogLog sketch of device ids per (date, key...)."""
    keys = ["tv_region"] if keys is None else keys
    return classified.groupBy(F.col("dt").alias("date"), *keys).agg(
        F.hll_sketch_agg("user_pseudo_id", SKETCH_LG_K).alias("users_sketch")
    )


def approx_period_users(sketches: DataFrame, start, end) -> DataFrame:
    """Estimated distinct users per TV region and for the UK over a period,
    from per-day sketches (``daily_user_sketches``)."""
    rows = _with_uk(sketches.where(in_period("date", start, end)))
    merged = rows.groupBy(F.col("_label").alias("tv_region")).agg(
        F.hll_union_agg("users_sketch", True).alias("_s")
    )
    return merged.select("tv_region", F.hll_sketch_estimate("_s").cast("bigint").alias("users_approx"))


def new_user_numbers(classified: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for users that ``known`` (``user_pseudo_id``, ``number``) lacks; none is given twice.

    Users who came at the same time get numbers near each other, so a day's
    users fill few bitmaps.  Store the result before using it: it may differ
    when it is computed again.
    """
    last = known.agg(F.max("number")).first()[0] or 0
    first_seen = classified.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.min("dt").alias("dt"))
    order = ["dt", "user_pseudo_id"]
    fresh = first_seen.join(known, "user_pseudo_id", "left_anti").repartitionByRange(*order).sortWithinPartitions(*order)
    return fresh.select("user_pseudo_id", (F.monotonically_increasing_id() + last + 1).alias("number"))


def daily_user_bitmaps(classified: DataFrame, numbers: DataFrame) -> DataFrame:
    """Which numbered users each TV region had on each day, a bitmap for every 32,768 numbers."""
    seen = classified.select(F.col("dt").alias("date"), "tv_region", "user_pseudo_id").distinct().join(numbers, "user_pseudo_id")
    return seen.groupBy("date", "tv_region", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users_bitmap")
    )


def bitmap_period_users(bitmaps: DataFrame, geo: DataFrame, start, end) -> DataFrame:
    """The rows of ``exact_period_users`` from ``daily_user_bitmaps`` and the daily rollup, without session rows."""
    parts = _with_uk(bitmaps.where(in_period("date", start, end))).groupBy(F.col("_label").alias("tv_region"), "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("users_bitmap")).alias("users")
    )
    users = parts.groupBy("tv_region").agg(F.sum("users").alias("users"))
    sums = _with_uk(geo.where(in_period("date", start, end))).groupBy(F.col("_label").alias("tv_region")).agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.sum("users").cast("bigint").alias("summed_users")
    )
    return sums.join(users, "tv_region", "left").select(
        "tv_region", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "sessions", "summed_users"
    )


def approx_city_users(classified: DataFrame) -> DataFrame:
    """Estimated distinct users per UK city and month."""
    rows = classified.where(is_uk("tv_region") & (F.col("city") != F.lit(NOT_SET)))
    per_month = rows.groupBy(F.trunc("dt", "month").alias("month"), "region", "city").agg(
        F.hll_sketch_agg("user_pseudo_id", SKETCH_LG_K).alias("_s")
    )
    return per_month.select("month", "region", "city", F.hll_sketch_estimate("_s").cast("bigint").alias("users_approx"))


def daily_city_sketches(classified: DataFrame) -> DataFrame:
    """One sketch of device ids per UK city and day; NULL where no event had an id."""
    rows = classified.where(is_uk("tv_region") & (F.col("city") != F.lit(NOT_SET)))
    return daily_user_sketches(rows, ["region", "city"])


def city_reach_movers(sketches: DataFrame, month, comparison_month) -> DataFrame:
    """Cities present in either month, ranked by the change in estimated users.

    ``sketches`` comes from ``daily_city_sketches``; each month is given by any
    of its dates.  Ties rank by region and city.
    """
    of = F.trunc("date", "month")
    now, before = (F.trunc(F.lit(str(day)).cast("date"), "month") for day in (month, comparison_month))

    def users(when):
        merged = F.hll_union_agg(F.when(of == when, F.col("users_sketch")), True)
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint")

    cities = sketches.where((of == now) | (of == before)).groupBy("region", "city").agg(
        users(now).alias("current_users"), users(before).alias("previous_users")
    )
    cities = cities.withColumn("change", F.col("current_users") - F.col("previous_users"))
    # One row per city: a bounded table, ranked in one place.
    order = Window.orderBy(F.abs("change").desc(), "region", "city")
    return cities.select(F.row_number().over(order).alias("rank"), "region", "city", "current_users", "previous_users", "change")
