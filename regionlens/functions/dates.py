"""Period filters and calendar buckets (weeks start on Monday)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def in_period(column: Column | str, start, end) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return column.between(date_lit(start), date_lit(end))


def bucket_of(column: Column | str, grain: str) -> Column:
    """First calendar day of the day, week (Monday) or month holding the date."""
    column = F.col(column) if isinstance(column, str) else column
    if grain == "day":
        return column
    if grain == "week":
        return F.date_trunc("week", column).cast("date")
    if grain == "month":
        return F.trunc(column, "month")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def bucket_last_day(bucket: Column, grain: str) -> Column:
    if grain == "day":
        return bucket
    if grain == "week":
        return F.date_add(bucket, 6)
    return F.last_day(bucket)


def bucket_starts(start, end, grain: str) -> Column:
    """Array of the labels of every bucket meeting ``[start, end]``."""
    first = bucket_of(date_lit(start), grain)
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[grain]
    return F.sequence(first, date_lit(end), F.expr(step))


def days_between(start, end) -> int:
    return (as_date(end) - as_date(start)).days + 1
