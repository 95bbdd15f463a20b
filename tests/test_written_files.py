"""Files that jobs write: exact names, reruns, workbooks read back, and step profiles."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from busyard.jobs import extract, fuel, payroll, profiles
from busyard.operators.quality import profile_steps
from busyard.sources.workbook import read_workbook_rows, sheet_rows, workbook_fragments, write_xml_workbooks

FIRST, LAST = dt.date(2024, 3, 18), dt.date(2024, 3, 24)


def test_extract_rerun_replaces_only_its_run_dates(spark, sf001, scratch):
    day = FIRST + dt.timedelta(days=1)
    extract.stop_extract_daily_files(spark, sf001, FIRST, day, out_path=scratch)
    first, second = (Path(scratch, f"stop_extract_{d}.csv") for d in (FIRST, day))
    whole = second.read_text()
    for file in (first, second):
        Path(scratch, f".{file.name}.crc").unlink(missing_ok=True)
        file.write_text("replaced by the test")
    extract.stop_extract_daily_files(spark, sf001, day, day, out_path=scratch)
    assert second.read_text() == whole and first.read_text() == "replaced by the test"


def test_a_broken_extract_is_reported(spark, sf001, scratch):
    """The file is damaged on purpose: a column is renamed and a number becomes text."""
    listed = extract.stop_extract_daily_files(spark, sf001, FIRST, FIRST, out_path=f"{scratch}/good").first()
    lines = Path(scratch, "good", listed.file_name).read_text().splitlines()
    cells = lines[1].split(",")
    cells[1] = "bus"
    Path(scratch, "broken.csv").write_text("\n".join([lines[0].replace("TRAIN,", "TRAM,"), ",".join(cells), *lines[2:]]))
    report = {r.column: r for r in extract.stop_extract_validation(spark, sf001, f"{scratch}/broken.csv").collect()}
    assert report["TRAIN"].missing and report["VEHICLE_NUMBER"].wrong_type == 1
    assert report["TRAM"].expected_type == "unexpected column"


def test_workbooks_read_back_as_written(spark, scratch):
    """Made-up tickets whose cells hold markup, spaces, leading zeros and nothing."""
    schema = "file_name string, line_no long, op string, key string, vehicle_number string, odometer string, tank string, total_fuel string, date string"
    tickets = [("a b.csv", 9, "[i]", "k", "007", "", " 5 ", "<&>", "é"), ("a b.csv", 3, "[i]", "k", " ", "&amp;", "'\"", "1.0", "x")]
    files = spark.createDataFrame([("a b.csv",), ("2024-01-01",)], "file_name string")
    write_xml_workbooks(workbook_fragments(spark.createDataFrame(tickets, schema), files), f"{scratch}/books")
    rows = sorted(map(tuple, read_workbook_rows(spark, f"{scratch}/books").collect()))
    assert [r[:3] for r in rows if r[1] == 1] == [("2024-01-01", 1, "2041"), ("a b.csv", 1, "2041")]
    assert [r[2:] for r in rows if r[1] > 1] == [tickets[1][2:], tickets[0][2:]]
    text = spark.read.text(f"{scratch}/books", wholetext=True).where("file_name = 'a b.csv'").first().value
    assert len(list(sheet_rows(text, "Sheet1"))) == 2
    assert 'ss:ExpandedColumnCount="7" ss:ExpandedRowCount="3"' in text


def test_step_profiles_count_while_writing(spark, scratch):
    numbers = spark.range(12).repartition(3)
    found = {r.step: r for r in profile_steps({"some": numbers, "none": numbers.where("id < 0"), "empty": numbers.limit(0)}, scratch).collect()}
    assert {step: r.num_records for step, r in found.items()} == {"some": 12, "none": 0, "empty": 0}
    assert len(found["some"].preview) == 5 and found["none"].preview == []
    assert spark.read.parquet(f"{scratch}/some").count() == 12


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_profiles_of_the_main_steps(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = {r.step: r.num_records for r in profiles.job_step_profiles(spark, tables).collect()}
    jobs = [fuel.electric_vehicles, fuel.metered_vehicles, fuel.fuel_ticket_cleaning, extract.fleet_vehicle_register]
    expected = {job.__name__: job(spark, tables).count() for job in jobs}
    weeks = payroll.payroll_blocks_by_employee_week(spark, tables).agg(F.sum("blocks")).first()[0]
    assert found == {**expected, "payroll_time_blocks": weeks, "stop_event_extract": found["stop_event_extract"]}
    assert found["stop_event_extract"] > 0
