"""Dashboard pages as single results.

* overview: UK KPIs, the TV region league (household index, revenue share) and
  top cities, stacked in one long table (section, rank, place, measure, value).
* trends: a metric series with its year-earlier value and on-air flags.
* campaign impact: one row per flight with its validation issues, baseline
  indexes, uplift, carryover and incremental volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.functions.metrics import RATIOS
from regionlens.operators import campaigns, reports, trends

OVERVIEW_COLUMNS = ["section", "rank", "tv_region", "region", "city", "measure", "value"]


def _long(frame: DataFrame, section: str, measures: list[str], rank=None, tv_region=None, region=None, city=None) -> DataFrame:
    none = F.lit(None).cast("string")
    cells = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ]))
    out = frame.select(
        F.lit(section).alias("section"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        (tv_region if tv_region is not None else none).alias("tv_region"),
        (region if region is not None else none).alias("region"),
        (city if city is not None else none).alias("city"),
        cells.alias("_c"),
    )
    return out.select(*OVERVIEW_COLUMNS[:5], "_c.measure", "_c.value")


def overview_tab(geo: DataFrame, households: DataFrame, start, end, top_metric: str = "revenue", k: int = 10) -> DataFrame:
    """The overview page in one long table."""
    kpis = reports.uk_kpis(geo, start, end)
    kpi_measures = ["sessions", "users", "new_users", "engaged_sessions", "transactions", "revenue", *RATIOS]
    league = reports.region_league(geo, households, start, end)
    league_measures = ["sessions", "transactions", "revenue", "households", "per_1k", "index", "share"]
    cities = reports.top_cities(geo, top_metric, start, end, k)
    return (
        _long(kpis, "uk_kpis", kpi_measures)
        .unionByName(_long(league, "region_league", league_measures, rank=F.col("rank"), tv_region=F.col("tv_region")))
        .unionByName(_long(cities, "top_cities", ["value"], rank=F.col("rank"), region=F.col("region"), city=F.col("city")))
    )


def trends_tab(geo: DataFrame, flights: DataFrame, metric: str, grain: str, by: str, start, end) -> DataFrame:
    """The trend series with year-over-year comparison and on-air flags."""
    series = trends.year_over_year(geo, metric, grain, by, start, end)
    return trends.on_air_flags(series, flights, grain, by, start, end).select(
        "bucket", "key", "value", "prior_value", "pct_change", "on_air"
    )


def campaign_impact_tab(geo: DataFrame, flights: DataFrame, region_map: DataFrame, metric: str) -> DataFrame:
    """One row per flight, or per id of flights that cannot be analysed: issues, whether it is analysed, and its results.

    Every figure comes from one aggregation of the daily cohorts: phase sums
    and day counts give uplift, carryover, incremental volume and the mean
    baseline index of each cohort during the flight.
    """
    cohorts = campaigns.flight_cohorts(geo, flights, metric, keep_flight=True)
    aggs = []
    for cohort, letter in (("test", "t"), ("control", "c")):
        for phase in campaigns.PHASES:
            hit = (F.col("cohort") == cohort) & (F.col("phase") == phase)
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col("value"))), F.lit(0.0)).alias(f"{letter}_{phase}"))
            aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"{letter}_{phase}_days"))
    sums = cohorts.groupBy("flight_id", "flight").agg(*aggs)

    def compare(test, control):
        expected = F.try_divide(control * F.col("t_baseline"), F.col("c_baseline"))
        incremental = test - expected
        return expected, incremental, F.try_divide(100 * incremental, expected)

    def flight_index(letter: str):
        flight_mean = F.try_divide(F.col(f"{letter}_flight"), F.col(f"{letter}_flight_days").cast("double"))
        base_mean = F.try_divide(F.col(f"{letter}_baseline"), F.col(f"{letter}_baseline_days").cast("double"))
        return F.try_divide(100 * flight_mean, base_mean)

    fe, fi, fu = compare(F.col("t_flight"), F.col("c_flight"))
    ce, ci, cu = compare(F.col("t_carryover"), F.col("c_carryover"))
    te, ti, tu = compare(F.col("t_flight") + F.col("t_carryover"), F.col("c_flight") + F.col("c_carryover"))
    results = sums.select(
        "flight_id", "flight.start_date", "flight.end_date",
        F.col("t_baseline").alias("test_baseline"), F.col("c_baseline").alias("control_baseline"),
        F.col("t_flight").alias("test_flight"), F.col("c_flight").alias("control_flight"),
        fe.alias("flight_expected"), fi.alias("flight_incremental"), fu.alias("flight_uplift_pct"),
        F.col("t_carryover").alias("test_carryover"), F.col("c_carryover").alias("control_carryover"),
        ce.alias("carryover_expected"), ci.alias("carryover_incremental"), cu.alias("carryover_uplift_pct"),
        ti.alias("total_incremental"), tu.alias("total_uplift_pct"),
        flight_index("t").alias("test_flight_index"), flight_index("c").alias("control_flight_index"),
    )
    issues = campaigns.flight_validation(flights, region_map).groupBy("flight_id").agg(
        F.array_sort(F.collect_set(F.concat_ws(": ", "issue", "detail"))).alias("issues")
    )
    ids = flights.select("flight_id").distinct()
    usable = campaigns.usable_flights(flights).select("flight_id").distinct().withColumn("analysed", F.lit(True))
    return (
        ids.join(issues, "flight_id", "left")
        .join(usable, "flight_id", "left")
        .join(results, "flight_id", "left")
        .withColumn("issues", F.coalesce("issues", F.array().cast("array<string>")))
        .withColumn("analysed", F.coalesce("analysed", F.lit(False)))
    )


# -- standard runs over a data folder ----------------------------------------------


def overview_tab_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from regionlens.plans import runs

    return overview_tab(runs.stored_geo_daily(spark, data_dir), runs.households_table(spark, data_dir), *runs.PERIOD)


def trends_tab_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from regionlens.plans import runs

    return trends_tab(runs.stored_geo_daily(spark, data_dir), runs.flights_table(spark, data_dir), "revenue", "month", "tv_region", *runs.PERIOD)


def campaign_impact_tab_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from regionlens.plans import runs

    return campaign_impact_tab(
        runs.stored_geo_daily(spark, data_dir), runs.flights_table(spark, data_dir), runs.region_map(spark, data_dir), runs.CAMPAIGN_METRIC
    )
