"""Measures, ratios and money arithmetic shared by rollups and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Revenue is summed as an exact decimal, then rounded half away from zero.
MONEY = DecimalType(38, 6)

# Stored measures of geo_daily (geo_channel_daily has all but new_users).
MEASURES = ["sessions", "users", "new_users", "engaged_sessions", "transactions", "revenue"]
CHANNEL_MEASURES = ["sessions", "users", "engaged_sessions", "transactions", "revenue"]
# Ratios of sums: name -> (numerator, denominator).
RATIOS = {
    "engagement_rate": ("engaged_sessions", "sessions"),
    "conversion_rate": ("transactions", "sessions"),
    "aov": ("revenue", "transactions"),
}
METRICS = MEASURES + list(RATIOS)


def money_sum(column: str | Column) -> Column:
    """Aggregate: exact decimal sum of a money column rounded to 2 places, as double."""
    column = F.col(column) if isinstance(column, str) else column
    return F.round(F.sum(column.cast(MONEY)), 2).cast("double")


def measure_sum(measure: str) -> Column:
    """Aggregate of one stored measure over rollup rows (revenue rounded), as double."""
    if measure == "revenue":
        return money_sum("revenue")
    return F.coalesce(F.sum(measure), F.lit(0)).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def check_metric(metric: str, allowed: list[str] | None = None) -> str:
    allowed = METRICS if allowed is None else allowed
    if metric not in allowed:
        raise ValueError(f"metric must be one of {allowed}, not {metric!r}")
    return metric


def metric_parts(metric: str) -> list[str]:
    """The stored measures a metric is computed from."""
    return list(RATIOS[metric]) if metric in RATIOS else [metric]


def metric_from_sums(metric: str, prefix: str = "") -> Column:
    """The metric from per-measure sum columns named ``prefix + measure``."""
    if metric in RATIOS:
        num, den = RATIOS[metric]
        return ratio(F.col(prefix + num), F.col(prefix + den))
    return F.col(prefix + metric).cast("double")


def sums_for(metric: str, prefix: str = "") -> list[Column]:
    """Aggregates producing the sum columns that ``metric_from_sums`` reads.

    Revenue is summed exactly and rounded to 2 places before any ratio.
    """
    return [measure_sum(m).alias(prefix + m) for m in metric_parts(metric)]
