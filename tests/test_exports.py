"""The CSV pack against the reports it was written from."""

from regionlens import schemas
from regionlens.plans import exports, runs
from regionlens.sources import files
from tests.helpers import assert_same_rows

TABS = {
    "Overview": ["uk_kpis", "region_league", "top_cities"],
    "Trends": ["trends_tab"],
    "TV Regions": ["household_index", "region_metrics"],
    "Cities": ["city_table", "city_movers"],
    "Map": ["store_markers"],
    "Channel Mix": ["channel_mix", "tv_halo"],
    "Campaign Impact": ["flight_validation", "baseline_index", "campaign_uplift", "campaign_carryover", "incremental_volume"],
}


def _pack(spark, data_dir, flights):
    return exports.tab_reports(
        runs.stored_geo_daily(spark, data_dir), runs.stored_geo_channel_daily(spark, data_dir), runs.households_table(spark, data_dir),
        runs.stores_table(spark, data_dir), flights, runs.region_map(spark, data_dir), *runs.QUARTER,
    )


def test_every_file_reads_back_as_its_report(spark, sf0001, tmp_path):
    pack = _pack(spark, sf0001, runs.flights_table(spark, sf0001))
    listed = exports.export_pack(pack, str(tmp_path)).collect()
    assert [(row.tab, row.report) for row in listed] == [(tab, name) for tab, names in TABS.items() for name in names]
    for row in listed:
        report = pack[row.tab][row.report]
        expected = report.collect()
        assert row.header == ",".join(report.columns) and row.rows == len(expected)
        assert len(list((tmp_path / row.report).glob("*.csv"))) == 1
        assert_same_rows(files.read_csv(spark, f"{tmp_path}/{row.report}", report.schema).collect(), expected, row.report)
    assert {row.report for row in listed if not row.rows} <= {"city_movers"}  # no sales in so few events


def test_reports_without_rows_have_a_header(spark, sf0001, tmp_path):
    pack = _pack(spark, sf0001, spark.createDataFrame([], schemas.FLIGHTS))
    listed = {row.report: row for row in exports.export_pack({"Campaign Impact": pack["Campaign Impact"]}, str(tmp_path)).collect()}
    assert {row.rows for row in listed.values()} == {0}
    assert listed["baseline_index"].header == "flight_id,cohort,date,phase,value,base_mean,index"
    text = next((tmp_path / "campaign_uplift").glob("*.csv")).read_text()
    assert text == ",".join(pack["Campaign Impact"]["campaign_uplift"].columns) + "\n"
