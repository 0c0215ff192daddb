"""Every dashboard report as a CSV file, for agencies without access to the tables."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from regionlens.context import stored_copy
from regionlens.functions.dates import as_date, days_between
from regionlens.operators import campaigns, channel_reports, reports
from regionlens.plans.tabs import trends_tab
from regionlens.sources import files

# The reports are small; several are written at a time, since each leaves most of a cluster idle.
WRITERS = 4


def tab_reports(
    geo: DataFrame, channels: DataFrame, households: DataFrame, stores: DataFrame, flights: DataFrame, region_map: DataFrame,
    start, end, metric: str = "revenue", grain: str = "week", by: str = "tv_region",
) -> dict[str, dict[str, DataFrame]]:
    """The reports of each dashboard tab by name, all for one metric and period.

    Comparisons are with the preceding period of equal length.  Campaign
    reports cover whole flights, whatever the period.
    """
    start, end = as_date(start), as_date(end)
    before = (start - _dt.timedelta(days=days_between(start, end)), start - _dt.timedelta(days=1))
    cohorts = stored_copy(campaigns.flight_cohorts(geo, flights, metric, keep_flight=True), "cohorts")
    return {
        "Overview": {
            "uk_kpis": reports.uk_kpis(geo, start, end),
            "region_league": reports.region_league(geo, households, start, end),
            "top_cities": reports.top_cities(geo, metric, start, end),
        },
        "Trends": {"trends_tab": trends_tab(geo, flights, metric, grain, by, start, end)},
        "TV Regions": {
            "household_index": reports.household_index(geo, households, metric, start, end),
            "region_metrics": reports.region_metrics(geo, start, end),
        },
        "Cities": {
            "city_table": reports.city_table(geo, start, end),
            "city_movers": reports.city_movers(geo, metric, start, end, *before),
        },
        "Map": {"store_markers": reports.store_markers(reports.map_points(geo, region_map, metric, start, end), stores)},
        "Channel Mix": {
            "channel_mix": channel_reports.channel_mix(channels, metric, start, end),
            "tv_halo": channel_reports.tv_halo(channels, metric, start, end, *before),
        },
        "Campaign Impact": {
            "flight_validation": campaigns.flight_validation(flights, region_map),
            "baseline_index": campaigns.baseline_index(cohorts),
            "campaign_uplift": campaigns.campaign_uplift(cohorts),
            "campaign_carryover": campaigns.campaign_carryover(cohorts),
            "incremental_volume": campaigns.incremental_volume(cohorts),
        },
    }


def export_pack(tabs: dict[str, dict[str, DataFrame]], folder: str) -> DataFrame:
    """Write each report to a CSV folder of its own below ``folder``, as one file.

    Ranked reports are in order of rank, others in order of their columns.  A
    report without rows still has its header.  Returns what was written, as the
    files say: ``tab``, ``report``, ``header`` (column names) and ``rows``.
    """

    def write(tab: str, name: str, report: DataFrame) -> tuple:
        path = f"{folder}/{name}"
        order = [column for column in ("direction", "rank") if column in report.columns] or report.columns
        files.export_csv(report.orderBy(*order), path, single_file=True)
        spark = report.sparkSession
        header = spark.read.options(**files.CSV_OPTIONS).csv(path).columns
        return tab, name, ",".join(header), files.read_csv(spark, path, report.schema).count()

    pack = [(tab, name, report) for tab, named in tabs.items() for name, report in named.items()]
    with ThreadPoolExecutor(WRITERS) as pool:
        written = list(pool.map(write, *zip(*pack)))
    return pack[0][2].sparkSession.createDataFrame(written, "tab string, report string, header string, rows bigint")
