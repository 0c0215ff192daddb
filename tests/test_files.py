"""CSV and JSON exchange round trips, including awkward text."""

import datetime as _dt
import tempfile

import pytest

from regionlens import schemas
from regionlens.sources import files


def _folder() -> str:
    return tempfile.mkdtemp(prefix="regionlens-test-")


def test_csv_round_trip_keeps_text_exact(spark):
    # Made-up city names with commas, quotes, line breaks, spaces and accents.
    rows = [("a, b", 1, 1.25), ('say "hi"', 2, None), ("two\nlines", 3, 0.1), (" pad ", 4, 2.0),
            ("Llanfôr", 5, 3.5), ("", 6, 1e-7), (None, 7, 123456789.123)]
    df = spark.createDataFrame(rows, "city string, n bigint, x double")
    path = f"{_folder()}/out"
    files.export_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r["n"]) == sorted(df.collect(), key=lambda r: r["n"])


def test_households_csv_rejects_fractional_counts(spark):
    path = f"{_folder()}/hh.csv"
    with open(path, "w") as handle:
        handle.write("tv_region,households\nA ,100\nB,2.5\n")
    with pytest.raises(Exception):
        files.load_households(spark, path).collect()


def test_households_csv_keeps_region_text(spark):
    path = f"{_folder()}/hh.csv"
    with open(path, "w") as handle:
        handle.write("tv_region,households\nA ,100\nNowhere,7\n")
    assert files.load_households(spark, path).collect() == [("A ", 100), ("Nowhere", 7)]


def test_flights_json_array_and_lines(spark):
    folder = _folder()
    with open(f"{folder}/flights.json", "w") as handle:
        handle.write('[{"flight_id": "f1", "start_date": "2024-01-15", "end_date": "2024-01-21", '
                     '"test_regions": ["London", "Midlands"], "control_regions": ["Yorkshire"], '
                     '"baseline_days": null},\n {"flight_id": "f1", "start_date": "2024-01-15", '
                     '"end_date": "2024-01-21", "test_regions": ["London", "Midlands"], '
                     '"control_regions": ["Yorkshire"], "baseline_days": null, "carryover_days": null}]')
    got = files.import_flights_json(spark, f"{folder}/flights.json").collect()
    assert len(got) == 2 and got[0] == got[1]
    assert got[0]["start_date"] == _dt.date(2024, 1, 15) and got[0]["baseline_days"] is None
    lines = f"{folder}/lines"
    files.export_flights_json(spark.createDataFrame(got, schemas.FLIGHTS), lines)
    assert sorted(files.import_flights_json(spark, lines).collect()) == sorted(got)


def test_malformed_flight_json_fails(spark):
    folder = _folder()
    with open(f"{folder}/bad.json", "w") as handle:
        handle.write('[{"flight_id": "f1", "start_date": "not a date"}, {"flight_id": ]')
    with pytest.raises(Exception):
        files.import_flights_json(spark, f"{folder}/bad.json").collect()


def test_files_written_by_people_and_reports_read_back(spark):
    folder = _folder()
    # Made-up region name with quotes and a comma, as a report writes it.
    homes = spark.createDataFrame([('A "b", c', 5), (" D ", 6)], schemas.HOUSEHOLDS)
    files.export_csv(homes, f"{folder}/homes")
    assert sorted(files.load_households(spark, f"{folder}/homes").collect()) == sorted(homes.collect())
    with open(f"{folder}/flights.json", "w") as handle:
        handle.write('\r\n\t[{"flight_id": "f", "start_date": "2024-01-15", "end_date": "2024-01-21", '
                     '"test_regions": ["A"], "control_regions": ["B"]}]\n')
    assert [r["flight_id"] for r in files.import_flights_json(spark, f"{folder}/flights.json").collect()] == ["f"]
    lists = spark.createDataFrame([("f", ["a, b", "c"])], "flight_id string, issues array<string>")
    files.export_csv(lists, f"{folder}/lists")
    back = spark.read.options(**files.CSV_OPTIONS).csv(f"{folder}/lists").first()
    assert tuple(back) == ("f", '["a, b","c"]')
