"""Comparison of query results as multisets, with a tolerance for doubles."""

from __future__ import annotations

import datetime as _dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, _dt.datetime):
        return value
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    left, right = normalized(actual), normalized(expected)
    assert len(left) == len(right), f"{context}: {len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"{context}: row {a} differs from {b}"


def spark_rows(df) -> list:
    return df.collect()


def duck_rows(con, sql: str) -> list:
    return con.sql(sql).fetchall()
