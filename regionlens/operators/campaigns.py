"""Campaign flights: validation, daily test and control cohorts, uplift.

A flight's baseline is the ``baseline_days`` before its start (default 28),
the flight runs start through end, and the carryover is the
``carryover_days`` after the end (default 7).  With T and C the test and
control sums of a phase::

    expected(phase)    = C(phase) * T(baseline) / C(baseline)
    incremental(phase) = T(phase) - expected(phase)
    uplift_pct(phase)  = 100 * incremental(phase) / expected(phase)

Flights are few and small; everything here aggregates the daily rollup to
(date, tv_region) first, so the fact side never meets flights row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.dates import bucket_of, bucket_starts, date_lit, in_period
from regionlens.functions.dimensions import sized_broadcast
from regionlens.functions.geography import NON_UK, UK_OTHER
from regionlens.functions.metrics import MEASURES, MONEY, check_metric, measure_sum

DEFAULT_BASELINE_DAYS = 28
DEFAULT_CARRYOVER_DAYS = 7
PHASES = ("baseline", "flight", "carryover")


def unique_flights(flights: DataFrame) -> DataFrame:
    """Flights with default day counts filled in; rows then equal count once."""
    return flights.select(
        "flight_id", "start_date", "end_date", "test_regions", "control_regions",
        F.coalesce("baseline_days", F.lit(DEFAULT_BASELINE_DAYS)).alias("baseline_days"),
        F.coalesce("carryover_days", F.lit(DEFAULT_CARRYOVER_DAYS)).alias("carryover_days"),
    ).distinct()


def _in_both() -> F.Column:
    return F.coalesce(F.arrays_overlap("test_regions", "control_regions"), F.lit(False))


def usable_flights(flights: DataFrame) -> DataFrame:
    """Flights the uplift analysis can use: ends on or after its start, both
    lists non-empty, and no region in both lists."""
    return unique_flights(flights).where(
        (F.col("end_date") >= F.col("start_date"))
        & (F.size("test_regions") > 0)
        & (F.size("control_regions") > 0)
        & ~_in_both()
    )


def flight_validation(flights: DataFrame, region_map: DataFrame) -> DataFrame:
    """One row per (flight_id, issue, detail) for flights with problems."""
    repeated = (
        flights.groupBy(*flights.columns).count().where("count > 1")
        .select("flight_id", F.lit("repeated").alias("issue"), F.lit(None).cast("string").alias("detail"))
    )
    unique = flights.distinct()

    def simple(issue: str, condition) -> DataFrame:
        return unique.where(condition).select(
            "flight_id", F.lit(issue).alias("issue"), F.lit(None).cast("string").alias("detail")
        )

    end_before = simple("end_before_start", F.col("end_date") < F.col("start_date"))
    empty_test = simple("empty_test", F.size("test_regions") == 0)
    empty_control = simple("empty_control", F.size("control_regions") == 0)
    in_both = unique.select(
        "flight_id", F.explode(F.array_intersect("test_regions", "control_regions")).alias("detail")
    ).where(F.col("detail").isNotNull()).select("flight_id", F.lit("in_both").alias("issue"), "detail")
    listed = unique.select(
        "flight_id", F.explode(F.concat("test_regions", "control_regions")).alias("detail")
    )
    known = sized_broadcast(region_map.select(F.col("tv_region").alias("detail")).distinct())
    unknown = listed.join(known, "detail", "left_anti").select(
        "flight_id", F.lit("unknown_region").alias("issue"), "detail"
    )
    return (
        repeated.unionByName(end_before).unionByName(empty_test).unionByName(empty_control)
        .unionByName(in_both).unionByName(unknown).distinct()
    )


def _per_flight(cohorts: DataFrame) -> list[str]:
    """Keys of one flight: its whole definition where the cohorts carry it, since ids may repeat."""
    return ["flight_id", *(["flight"] if "flight" in cohorts.columns else [])]


def flight_cohorts(geo: DataFrame, flights: DataFrame, metric: str, keep_flight: bool = False) -> DataFrame:
    """Daily test and control totals per usable flight, tagged by phase.

    Different flights under one id give rows of their own.  ``keep_flight``
    adds each row's flight definition as ``flight``, by which the functions
    below tell such flights apart.

    Dates run from the baseline start to the carryover end, clipped to the
    first and last dates of ``geo``; a day without rows is 0.
    """
    check_metric(metric, MEASURES)
    value = F.col(metric).cast(MONEY) if metric == "revenue" else F.col(metric)
    daily = geo.groupBy("date", "tv_region").agg(F.sum(value).alias("_v"))
    bounds = geo.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    usable = usable_flights(flights)
    usable = usable.withColumn("flight", F.struct(*usable.columns))
    if bounds["lo"] is None:
        empty = _empty_cohorts(usable)
        return empty if keep_flight else empty.drop("flight")
    lo = F.greatest(F.date_sub("start_date", F.col("baseline_days")), F.lit(bounds["lo"]))
    hi = F.least(F.date_add("end_date", F.col("carryover_days")), F.lit(bounds["hi"]))
    days = usable.where(lo <= hi).select(
        "flight_id", "flight", "start_date", "end_date", "test_regions", "control_regions",
        F.explode(F.sequence(lo, hi)).alias("date"),
    )
    phase = (
        F.when(F.col("date") < F.col("start_date"), "baseline")
        .when(F.col("date") <= F.col("end_date"), "flight")
        .otherwise("carryover")
    )
    cohort_days = days.select(
        "flight_id", "flight", "date", phase.alias("phase"),
        F.explode(F.array(
            F.struct(F.lit("test").alias("cohort"), F.array_distinct("test_regions").alias("regions")),
            F.struct(F.lit("control").alias("cohort"), F.array_distinct("control_regions").alias("regions")),
        )).alias("_c"),
    ).select("flight_id", "flight", "date", "phase", F.col("_c.cohort").alias("cohort"), F.col("_c.regions").alias("regions"))
    per_region = cohort_days.select(
        "flight_id", "flight", "cohort", "date", "phase", F.explode("regions").alias("tv_region")
    )
    joined = per_region.join(daily, ["date", "tv_region"], "left")
    total = F.coalesce(F.sum("_v"), F.lit(0))
    value_out = F.round(total.cast(MONEY), 2).cast("double") if metric == "revenue" else total.cast("double")
    totals = joined.groupBy("flight_id", "flight", "cohort", "date", "phase").agg(value_out.alias("value"))
    return totals.select("flight_id", "cohort", "date", "phase", "value", *["flight"] * keep_flight)


def _empty_cohorts(usable: DataFrame) -> DataFrame:
    return usable.where(F.lit(False)).select(
        "flight_id", F.lit("test").alias("cohort"), F.col("start_date").alias("date"),
        F.lit("baseline").alias("phase"), F.lit(0.0).alias("value"), "flight",
    )


def baseline_index(cohorts: DataFrame) -> DataFrame:
    """Each cohort's daily value as 100 x value / its baseline daily mean."""
    per_cohort = Window.partitionBy(*_per_flight(cohorts), "cohort")
    base_mean = F.avg(F.when(F.col("phase") == "baseline", F.col("value"))).over(per_cohort)
    return cohorts.withColumn("base_mean", base_mean).withColumn(
        "index", F.try_divide(100 * F.col("value"), F.col("base_mean"))
    ).drop("flight")


def _phase_sums(cohorts: DataFrame) -> DataFrame:
    aggs = []
    for cohort, letter in (("test", "t"), ("control", "c")):
        for phase in PHASES:
            condition = (F.col("cohort") == cohort) & (F.col("phase") == phase)
            aggs.append(F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0.0)).alias(f"{letter}_{phase}"))
    return cohorts.groupBy(*_per_flight(cohorts)).agg(*aggs)


def compare_phases(test, control, test_base, control_base):
    """What the control regions predict for the test regions, the difference from it, and that in percent."""
    expected = F.try_divide(control * test_base, control_base)
    incremental = test - expected
    return expected, incremental, F.try_divide(100 * incremental, expected)


def _phase_uplift(cohorts: DataFrame, phase: str) -> DataFrame:
    sums = _phase_sums(cohorts)
    t, c = F.col(f"t_{phase}"), F.col(f"c_{phase}")
    expected, incremental, uplift = compare_phases(t, c, F.col("t_baseline"), F.col("c_baseline"))
    return sums.select(
        "flight_id",
        F.col("t_baseline").alias("test_baseline"),
        F.col("c_baseline").alias("control_baseline"),
        t.alias(f"test_{phase}"),
        c.alias(f"control_{phase}"),
        expected.alias("expected"),
        incremental.alias("incremental"),
        uplift.alias("uplift_pct"),
    )


def campaign_uplift(cohorts: DataFrame) -> DataFrame:
    """Test against expected during each flight, in percent."""
    return _phase_uplift(cohorts, "flight")


def campaign_carryover(cohorts: DataFrame) -> DataFrame:
    """Test against expected in the days after each flight, in percent."""
    return _phase_uplift(cohorts, "carryover")


def incremental_volume(cohorts: DataFrame) -> DataFrame:
    """Actual minus expected for the flight, the carryover and both together."""
    sums = _phase_sums(cohorts)
    spans = F.array(
        F.struct(F.lit("flight").alias("span"), F.col("t_flight").alias("actual"), F.col("c_flight").alias("control")),
        F.struct(F.lit("carryover").alias("span"), F.col("t_carryover").alias("actual"), F.col("c_carryover").alias("control")),
        F.struct(
            F.lit("flight_and_carryover").alias("span"),
            (F.col("t_flight") + F.col("t_carryover")).alias("actual"),
            (F.col("c_flight") + F.col("c_carryover")).alias("control"),
        ),
    )
    rows = sums.select("flight_id", "t_baseline", "c_baseline", F.explode(spans).alias("_s")).select(
        "flight_id", "t_baseline", "c_baseline", "_s.span", "_s.actual", "_s.control"
    )
    expected, incremental, uplift = compare_phases(F.col("actual"), F.col("control"), F.col("t_baseline"), F.col("c_baseline"))
    return rows.select(
        "flight_id", "span", "actual", "control",
        expected.alias("expected"), incremental.alias("incremental"), uplift.alias("uplift_pct"),
    )


def control_region_match(geo: DataFrame, metric: str, start, end) -> DataFrame:
    """For each mapped TV region the others, ranked by how alike their weeks run.

    Compares sums of a stored measure over the weeks that lie wholly in the
    period, missing data as 0, by Pearson correlation (NULL where a region's
    weeks are all equal).  ``volume_ratio`` is the other region's total over
    the region's own.  A pair is correlated once and listed both ways.  A
    period without a whole week gives no rows.
    """
    check_metric(metric, MEASURES)
    rows = geo.where(in_period("date", start, end) & ~F.col("tv_region").isin(NON_UK, UK_OTHER))
    weekly = rows.groupBy("tv_region", bucket_of("date", "week").alias("week")).agg(measure_sum(metric).alias("value"))
    whole = F.filter(bucket_starts(start, end, "week"), lambda w: (w >= date_lit(start)) & (F.date_add(w, 6) <= date_lit(end)))
    grid = weekly.select("tv_region").distinct().withColumn("week", F.explode(whole))
    series = grid.join(weekly, ["tv_region", "week"], "left").fillna(0.0, ["value"]).select("week", "tv_region", "value")
    both = series.toDF("week", "a", "x").join(series.toDF("week", "b", "y"), "week").where("a < b")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # corr() fails on equal values instead of returning NULL.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    pairs = both.groupBy("a", "b").agg(
        F.when(varied, F.round(correlation, 6)).alias("correlation"), F.sum("x").alias("x"), F.sum("y").alias("y")
    )
    ways = F.array(*[
        F.struct(F.col(test).alias("test_region"), F.col(control).alias("control_region"), F.col("correlation"),
                 F.try_divide(F.col(other), F.col(own)).alias("volume_ratio"))
        for test, control, own, other in (("a", "b", "x", "y"), ("b", "a", "y", "x"))
    ])
    order = Window.partitionBy("test_region").orderBy(F.col("correlation").desc_nulls_last(), "control_region")
    return pairs.select(F.explode(ways).alias("way")).select("way.*").withColumn("rank", F.row_number().over(order).cast("int"))
