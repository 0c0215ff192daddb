"""Metric series by calendar bucket, with comparisons and on-air flags.

The grid of (bucket, key) rows is generated per key from a calendar array,
with no cross join; data sums are joined onto it, so missing buckets read as
zero.  Comparison values come from shifting the comparison rows' dates into
the current period before bucketing, so gaps can never misalign a pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.dates import (
    GRAINS,
    as_date,
    bucket_of,
    bucket_starts,
    date_lit,
    days_between,
    in_period,
)
from regionlens.functions.dimensions import sized_broadcast
from regionlens.functions.geography import is_uk
from regionlens.functions.metrics import check_metric, metric_from_sums, metric_parts, sums_for

BY = ("tv_region", "nation")


def _keyed(geo: DataFrame, by: str) -> DataFrame:
    if by == "tv_region":
        return geo.withColumn("key", F.col("tv_region"))
    if by == "nation":
        return geo.where(is_uk("tv_region")).withColumn("key", F.col("region"))
    raise ValueError(f"by must be one of {BY}, not {by!r}")


def _check(metric: str, grain: str) -> None:
    check_metric(metric)
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def _grid(current: DataFrame, start, end, grain: str) -> DataFrame:
    keys = current.select("key").distinct()
    return keys.select(F.explode(bucket_starts(start, end, grain)).alias("bucket"), "key")


def _on_grid(grid: DataFrame, sums: DataFrame, metric: str, prefix: str) -> DataFrame:
    parts = [prefix + m for m in metric_parts(metric)]
    joined = grid.join(sums, ["bucket", "key"], "left")
    for column in parts:
        joined = joined.withColumn(column, F.coalesce(F.col(column), F.lit(0.0)))
    return joined


def _series(geo: DataFrame, metric: str, grain: str, by: str, start, end) -> tuple[DataFrame, DataFrame]:
    keyed = _keyed(geo, by)
    current = keyed.where(in_period("date", start, end))
    sums = current.groupBy(bucket_of("date", grain).alias("bucket"), "key").agg(*sums_for(metric, "cur_"))
    series = _on_grid(_grid(current, start, end, grain), sums, metric, "cur_")
    return keyed, series.withColumn("value", metric_from_sums(metric, "cur_"))


def metric_trend(geo: DataFrame, metric: str, grain: str, by: str, start, end) -> DataFrame:
    """One row per (bucket, key): the metric over the bucket's in-period rows."""
    _check(metric, grain)
    _, series = _series(geo, metric, grain, by, start, end)
    return series.select("bucket", "key", "value")


def _with_prior(series: DataFrame, prior_rows: DataFrame, metric: str) -> DataFrame:
    prior_sums = prior_rows.groupBy("bucket", "key").agg(*sums_for(metric, "pri_"))
    joined = _on_grid(series, prior_sums, metric, "pri_")
    prior = metric_from_sums(metric, "pri_")
    pct = F.try_divide(100 * (F.col("value") - F.col("prior_value")), F.col("prior_value"))
    return joined.withColumn("prior_value", prior).withColumn(
        "pct_change", F.when(F.col("prior_value") != 0, pct)
    ).select("bucket", "key", "value", "prior_value", "pct_change")


def year_over_year(geo: DataFrame, metric: str, grain: str, by: str, start, end) -> DataFrame:
    """The series beside the same bucket a year earlier (364 days for day and
    week grains, 12 calendar months for months) and the percentage change."""
    _check(metric, grain)
    keyed, series = _series(geo, metric, grain, by, start, end)
    if grain in ("day", "week"):
        shifted = F.date_add(F.col("date"), 364)
        prior_rows = keyed.where(in_period(shifted, start, end)).withColumn("bucket", bucket_of(shifted, grain))
    else:
        moved = F.add_months(F.col("date"), 12)
        bucket = F.add_months(F.trunc(F.col("date"), "month"), 12)
        whole = (bucket >= date_lit(start)) & (F.last_day(bucket) <= date_lit(end))
        exists = F.dayofmonth(moved) == F.dayofmonth(F.col("date"))
        prior_rows = keyed.where(whole | (exists & in_period(moved, start, end))).withColumn("bucket", bucket)
    return _with_prior(series, prior_rows, metric)


def period_over_period(geo: DataFrame, metric: str, grain: str, by: str, start, end) -> DataFrame:
    """The series beside the preceding period of equal length, shifted forward
    by that length before bucketing."""
    _check(metric, grain)
    keyed, series = _series(geo, metric, grain, by, start, end)
    length = days_between(start, end)
    cmp_start = as_date(start).toordinal() - length
    import datetime as _dt

    cmp_from = _dt.date.fromordinal(cmp_start)
    cmp_to = _dt.date.fromordinal(as_date(start).toordinal() - 1)
    prior_rows = keyed.where(in_period("date", cmp_from, cmp_to)).withColumn(
        "bucket", bucket_of(F.date_add(F.col("date"), length), grain)
    )
    return _with_prior(series, prior_rows, metric)


def on_air_flags(series: DataFrame, flights: DataFrame, grain: str, by: str, start, end) -> DataFrame:
    """``series`` (bucket, key, ...) with ``on_air``: some flight with
    start <= end overlaps the bucket's in-period dates, and for TV region
    series the key is one of its test regions.  Never adds rows.

    Flights become a short list of on-air buckets (and regions) first, which
    the series is matched with as it is.
    """
    valid = flights.where(F.col("start_date") <= F.col("end_date"))
    lo = F.greatest(F.col("start_date"), date_lit(start))
    hi = F.least(F.col("end_date"), date_lit(end))
    days = valid.where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("day"), "test_regions")
    on_air_bucket = bucket_of("day", grain).alias("bucket")
    if by == "tv_region":
        calendar = days.select(on_air_bucket, F.explode("test_regions").alias("key")).distinct()
    else:
        calendar = days.select(on_air_bucket).distinct()
    join_keys = calendar.columns
    flagged = series.join(sized_broadcast(calendar.withColumn("_hit", F.lit(True))), join_keys, "left")
    return flagged.select(*series.columns, F.coalesce("_hit", F.lit(False)).alias("on_air"))


def on_air(geo: DataFrame, flights: DataFrame, metric: str, grain: str, by: str, start, end) -> DataFrame:
    """The metric series with on-air shading flags."""
    return on_air_flags(metric_trend(geo, metric, grain, by, start, end), flights, grain, by, start, end)
