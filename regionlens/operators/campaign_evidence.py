"""How far a campaign's uplift can be trusted.

Every flight gets one daily series of its test and control regions over the
whole history, kept as running sums.  The sum of any days is then a difference
of two of them, so a flight can be moved to every possible start day without
reading the series again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.dimensions import sized_broadcast
from regionlens.functions.geography import NON_UK, UK_OTHER
from regionlens.functions.metrics import MEASURES, MONEY, check_metric
from regionlens.operators.campaigns import compare_phases, usable_flights


def on_air_days(flights: DataFrame) -> DataFrame:
    """Each ``date`` on which some of the usable ``flights`` is on air."""
    return flights.select(F.explode(F.sequence("start_date", "end_date")).alias("date")).distinct()


def exact_daily(geo: DataFrame, metric: str) -> DataFrame:
    """A stored measure per ``date`` and ``tv_region`` as ``value``, summed exactly."""
    value = F.col(metric).cast(MONEY if metric == "revenue" else "bigint")
    kind = MONEY if metric == "revenue" else "bigint"
    return geo.groupBy("date", "tv_region").agg(F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias("value"))


def _running_series(geo: DataFrame, flights: DataFrame, metric: str, first, last) -> DataFrame:
    """Per ``flight``, ``days``: sums of test, control and campaign days up to each day of the history, from none."""
    cohorts = F.explode(F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.array_distinct(f"{name}_regions").alias("regions")) for name in ("test", "control")
    ]))
    listed = flights.select("flight", cohorts.alias("c")).select("flight", "c.cohort", F.explode("c.regions").alias("tv_region"))
    daily = exact_daily(geo, metric)
    part = lambda name: F.when(F.col("cohort") == name, F.col("value")).otherwise(0).alias(name)
    found = listed.join(daily, "tv_region").select("flight", "date", part("test"), part("control"))
    every = flights.select("flight", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"), F.lit(0), F.lit(0))
    busy = sized_broadcast(on_air_days(flights).withColumn("busy", F.lit(1)))
    series = found.union(every).groupBy("flight", "date").agg(F.sum("test").alias("test"), F.sum("control").alias("control"))
    upto = Window.partitionBy("flight").orderBy("date")
    names = ("test", "control", "busy")
    sums = series.join(busy, "date", "left").fillna(0, ["busy"]).select("flight", "date", *[F.sum(n).over(upto).alias(n) for n in names])
    none = F.struct(*[F.lit(0).cast(sums.schema[n].dataType).alias(n) for n in names])
    days = F.transform(F.array_sort(F.collect_list(F.struct("date", *names))), lambda day: F.struct(*[day[n].alias(n) for n in names]))
    return sums.groupBy("flight").agg(F.concat(F.array(none), days).alias("days"))


def placebo_test(geo: DataFrame, flights: DataFrame, metric: str) -> DataFrame:
    """Each usable flight's uplift against that of the same flight on all other dates.

    A placebo keeps the flight's regions, length and baseline, but starts on
    another day.  It counts if its days lie within the history and none of its
    on-air days is one of any usable flight.  Returns the flight's
    ``uplift_pct``, the number of ``placebos`` that have an uplift, how many of
    them are ``as_large`` either way, and ``p_value``, the chance of such an
    uplift without a campaign: (1 + as_large) / (1 + placebos).  Both are NULL
    if the flight has no uplift.
    """
    check_metric(metric, MEASURES)
    usable = usable_flights(flights)
    usable = usable.withColumn("flight", F.struct(*usable.columns))
    first, last = geo.agg(F.min("date"), F.max("date")).first()
    columns = ["flight.flight_id", "flight.start_date", "flight.end_date"]
    if first is None:
        nothing = "CAST(NULL AS DOUBLE) uplift_pct", "0L placebos", "CAST(NULL AS BIGINT) as_large", "CAST(NULL AS DOUBLE) p_value"
        return usable.selectExpr(*columns, *nothing)
    history = (last - first).days + 1

    def total(name: str, start: Column, end: Column) -> Column:
        """Sum of the days numbered ``start`` to ``end``, from 1, as far as the history has them."""
        start, end = F.greatest(start, F.lit(1)), F.least(end, F.lit(history))
        span = F.get("days", end)[name] - F.get("days", start - 1)[name]
        return F.when(start <= end, span).otherwise(0).cast("double")

    baseline = F.greatest(F.col("flight.baseline_days"), F.lit(0))
    length = F.datediff("flight.end_date", "flight.start_date") + 1

    def uplift(start: Column) -> Column:
        on_air, before = (start, start + length - 1), (start - baseline, start - 1)
        sums = [total(name, *days) for days in (on_air, before) for name in ("test", "control")]
        return F.round(compare_phases(*sums)[2], 6)

    starts = F.when(baseline + length <= history, F.sequence(baseline + 1, history - length + 1))
    free = F.filter(starts, lambda day: total("busy", day, day + length - 1) == 0)
    moved = F.filter(F.transform(free, uplift), lambda value: value.isNotNull())
    found = _running_series(geo, usable, metric, first, last).select(
        *columns,
        uplift(F.datediff("flight.start_date", F.lit(first)) + 1).alias("uplift_pct"),
        F.coalesce(moved, F.array().cast("array<double>")).alias("moved"),
    )
    as_large = F.size(F.filter("moved", lambda value: F.abs(value) >= F.abs("uplift_pct")))
    return found.select(
        "flight_id", "start_date", "end_date", "uplift_pct",
        F.size("moved").cast("bigint").alias("placebos"),
        F.when(F.col("uplift_pct").isNotNull(), as_large).cast("bigint").alias("as_large"),
    ).withColumn("p_value", (1 + F.col("as_large")) / (1 + F.col("placebos")))


PLAN_BASELINE_DAYS = 28


def plan_tests(geo: DataFrame, flights: DataFrame, metric: str, weeks: tuple[int, ...] = (2, 4, 8)) -> DataFrame:
    """The smallest uplift that a campaign of some ``weeks`` could prove in each mapped TV region.

    A trial takes a region as if a campaign had run there, with all other
    mapped regions as control and a baseline of 28 days.  It may start on any
    day for which the history has all its days and no usable flight is on air
    on any of them.  ``trials`` counts those with an uplift; ``detectable_pct``
    is the least absolute uplift among them that at least 95 % do not exceed.
    """
    check_metric(metric, MEASURES)
    first, last = geo.agg(F.min("date"), F.max("date")).first()
    daily = exact_daily(geo.where(~F.col("tv_region").isin(NON_UK, UK_OTHER)), metric)
    history = F.array().cast("array<date>") if first is None else F.sequence(F.lit(first), F.lit(last))
    grid = daily.select("tv_region").distinct().withColumn("date", F.explode(history))
    busy = sized_broadcast(on_air_days(usable_flights(flights)).withColumn("busy", F.lit(1)))
    series = grid.join(daily, ["tv_region", "date"], "left").join(busy, "date", "left").fillna(0, ["busy"])
    series = series.withColumn("value", F.coalesce("value", F.lit(0).cast(daily.schema["value"].dataType)))
    series = series.withColumn("others", F.sum("value").over(Window.partitionBy("date")) - F.col("value"))

    days = Window.partitionBy("tv_region").orderBy("date")
    before = days.rowsBetween(-PLAN_BASELINE_DAYS, -1)

    def trial(length: int) -> Column:
        on_air, whole = days.rowsBetween(0, 7 * length - 1), days.rowsBetween(-PLAN_BASELINE_DAYS, 7 * length - 1)
        sums = [F.sum(name).over(span).cast("double") for span in (on_air, before) for name in ("value", "others")]
        free = (F.count("*").over(whole) == PLAN_BASELINE_DAYS + 7 * length) & (F.sum("busy").over(whole) == 0)
        return F.struct(F.lit(length).alias("weeks"), F.when(free, F.abs(compare_phases(*sums)[2])).alias("uplift"))

    trials = series.select("tv_region", F.array(*map(trial, weeks)).alias("t")).select("tv_region", F.explode("t").alias("t"))
    # At most one trial per day of the history.
    found = trials.groupBy("tv_region", "t.weeks").agg(F.array_sort(F.collect_list("t.uplift")).alias("uplifts"))
    enough = F.floor((F.size("uplifts") * 95 + 99) / 100).cast("int")
    return found.select(
        "tv_region", "weeks", F.size("uplifts").cast("bigint").alias("trials"),
        F.round(F.get("uplifts", enough - 1), 6).alias("detectable_pct"),
    )


def mix_weights(controls: np.ndarray, test: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that bring the controls (day by region) nearest to the test series.

    Nearest is the least sum of squared differences, and among equally near
    weights those with the least sum of squares.  Regions enter one at a time,
    the most helpful first, and leave when their weight would fall below 0.  A
    very small penalty on large weights decides between equally near ones.
    """
    n = controls.shape[1]
    size = np.linalg.norm(controls) or 1.0
    penalty = 1e-5 * size
    a, y = np.vstack([controls, penalty * np.eye(n)]), np.concatenate([test, np.zeros(n)])
    weights, used = np.zeros(n), np.zeros(n, bool)
    least = 1e-15 * size * (np.linalg.norm(test) or 1.0)
    for _ in range(10 * n):
        gain = np.where(used, -np.inf, a.T @ (y - a @ weights))
        if gain.max(initial=-np.inf) <= least:
            break
        used[gain.argmax()] = True
        while used.any():
            wanted = np.zeros(n)
            wanted[used] = np.linalg.lstsq(a[:, used], y, rcond=None)[0]
            low = used & (wanted <= 0)
            if not low.any():
                break
            step = (weights[low] / (weights[low] - wanted[low])).min()
            weights += step * (wanted - weights)
            used &= weights > 1e-15
        weights = np.where(used, wanted, 0.0)
    # The regions are known now; without the penalty their weights are exact.
    exact = np.zeros(n)
    exact[used] = np.linalg.lstsq(controls[:, used], test, rcond=1e-10)[0]
    return exact if (exact >= -1e-9).all() else weights


def weighted_controls(geo: DataFrame, flights: DataFrame, metric: str) -> DataFrame:
    """Each usable flight against the mix of regions that followed its test regions best before it.

    The mix is fitted over the days before the flight on which no usable flight
    is on air.  Mapped TV regions take part unless this flight, or one that is
    on air at the same time, tests them.  Returns the flight's own columns,
    ``fit_days``, ``controls`` (their number), ``actual`` and ``expected`` over
    its on-air days, ``incremental``, ``uplift_pct``, and ``weights`` by region.
    Without fit days or controls nothing is expected.
    """
    check_metric(metric, MEASURES)
    usable = usable_flights(flights)
    usable = usable.withColumn("flight", F.to_json(F.struct(*usable.columns)))
    daily = exact_daily(geo, metric).withColumn("value", F.col("value").cast("double"))
    first, last = geo.agg(F.min("date"), F.max("date")).first()
    regions = [row[0] for row in geo.select("tv_region").distinct().collect() if row[0] not in (NON_UK, UK_OTHER, None)]

    on_air = usable.select("flight", "test_regions", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    tested = on_air.select("flight", "date").join(on_air.select("date", F.explode("test_regions").alias("tv_region")), "date")
    tested = tested.groupBy("flight").agg(F.collect_set("tv_region").alias("tested"))
    free = F.array_except(F.array(*map(F.lit, regions)).cast("array<string>"), "tested")
    planned = usable.join(tested, "flight").withColumn("free", free)

    until = F.least("end_date", F.lit(last).cast("date"))
    history = F.when(until >= F.lit(first).cast("date"), F.sequence(F.lit(first).cast("date"), until))
    days = planned.withColumn("date", F.explode(history)).withColumn("on_air", F.col("date") >= F.col("start_date"))
    busy = sized_broadcast(on_air_days(usable).withColumn("busy", F.lit(True)))
    days = days.join(busy, "date", "left").where("on_air OR busy IS NULL")
    none = F.lit(None).cast("string")
    listed = F.concat(
        F.transform(F.array_distinct("test_regions"), lambda region: F.struct(region.alias("tv_region"), none.alias("control"))),
        F.transform("free", lambda region: F.struct(region.alias("tv_region"), region.alias("control"))),
    )
    series = days.select("flight", "date", "on_air", F.explode(listed).alias("r")).select("flight", "date", "on_air", "r.*")
    series = series.join(daily, ["date", "tv_region"], "left").groupBy("flight", "date", "on_air", "control").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        """One flight: at most its days by TV regions."""
        test = rows[rows.control.isna()].set_index("date").sort_index()
        table = rows.dropna(subset="control").pivot(index="date", columns="control", values="value").reindex(test.index)
        before = ~test.on_air.to_numpy(bool)
        found = {"flight": rows.flight.iloc[0], "fit_days": int(before.sum()), "actual": float(test.value[~before].sum())}
        found |= {"expected": None, "weights": {}}
        if before.any() and len(table.columns):
            weights = mix_weights(table[before].to_numpy(), test.value[before].to_numpy())
            found |= {"expected": float(table[~before].to_numpy().sum(axis=0) @ weights), "weights": dict(zip(table.columns, weights))}
        return pd.DataFrame([found])

    fitted = series.groupBy("flight").applyInPandas(
        fit, "flight string, fit_days bigint, actual double, expected double, weights map<string, double>"
    )
    incremental = F.col("actual") - F.col("expected")
    return planned.join(fitted, "flight", "left").fillna(0, ["fit_days", "actual"]).select(
        *usable.drop("flight").columns, "fit_days", F.size("free").cast("bigint").alias("controls"), "actual", "expected",
        incremental.alias("incremental"), F.try_divide(100 * incremental, F.col("expected")).alias("uplift_pct"), "weights",
    )
