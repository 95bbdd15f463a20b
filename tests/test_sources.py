"""Sources and sinks: round trips through files written by the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from busyard import schemas
from busyard.jobs import extract
from busyard.jobs.fuel import fuel_ticket_cleaning
from busyard.operators import fuel, stops
from busyard.operators.quality import conform, validate_contract
from busyard.operators.stops import lagged_service_day
from busyard.plans import gtfs
from busyard.sources.paged_json import land_json_pages, read_paged_json
from busyard.sources.tables import Tables
from busyard.sources.tickets import read_ticket_files


def test_ticket_files_read_back_like_the_landed_lines(spark, sf001, scratch):
    t = Tables(spark, sf001)
    first = fuel.earliest_copies(t.fuel_ticket_lines)
    for row in first.groupBy("file_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n").alias("text")
    ).collect():
        with open(os.path.join(scratch, row.file_name), "w", encoding="utf-8", newline="") as fh:
            fh.write(row.text)
    lines = read_ticket_files(spark, scratch)
    got = sorted(map(tuple, fuel.upload_rows(fuel.clean_tickets(lines, t.equipment)).collect()))
    assert got == sorted(map(tuple, fuel_ticket_cleaning(spark, sf001).collect()))


def test_paged_json_scan_reads_every_page(spark, scratch):
    df = spark.range(0, 237).select(F.col("id").alias("site_id"), F.format_string("s%d", "id").alias("site_name"))
    land_json_pages(df, f"{scratch}/pages", 50, "site_id")
    schema = "site_id long, site_name string"
    from pyspark.sql.types import _parse_datatype_string

    back = read_paged_json(spark, f"{scratch}/pages", _parse_datatype_string(schema), 237, 50)
    assert back.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_conform_and_validate_contract(spark):
    layout = [("A", schemas.L, False), ("B", schemas.S, True), ("C", schemas.DT, False)]
    df = spark.createDataFrame([("1", "x", "2024-01-01"), (None, None, "not a date")], "a string, b string, c string")
    report = {r.column: r for r in validate_contract(df.select(F.col("a").alias("A"), F.col("c").alias("C"), F.lit(1).alias("Z")), layout).collect()}
    assert report["A"].unexpected_nulls == 1 and report["C"].wrong_type == 1
    assert report["B"].missing and report["Z"].expected_type == "unexpected column"
    out = conform(df.limit(1), layout, {"A": "a", "B": "b", "C": "c"})
    assert out.columns == ["A", "B", "C"] and out.first().A == 1


def test_lagged_service_day(spark, sf001):
    t = Tables(spark, sf001)
    got = lagged_service_day(t.trips, dt.date(2024, 1, 20)).select("opd_date").distinct().collect()
    assert [r.opd_date for r in got] == [dt.date(2024, 1, 15)]


def test_ticket_parser_survives_bad_records(spark):
    """Made-up pump lines: numbers out of range, text after a quote, a very long note."""
    from busyard.operators import fuel

    note = "x," * 50_000
    lines = ["preamble", "RIH,Vehicle Number,Odometer,Total Fuel,Date,Note"] + [
        f'{rih},{vehicle},5,0.0005,1/2/2024 1:05 PM,{text}'
        for rih, vehicle, text in [("99999999999", "7", "a"), ("1", "9" * 20, "a"), ("1", '"22"01', "a"), ("1", "8", f'"{note}"')]
    ]
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string").selectExpr(
        "file_name", "line_no", "line", "timestamp_ntz'2024-01-03 00:00:00' as landed_at")
    reasons = {r.line_no: r.reason for r in fuel.ticket_quarantine(frame).collect()}
    assert reasons == {3: "rih_not_integer", 4: "vehicle_not_integer", 5: "text_after_quote"}
    parsed = fuel.ticket_csv_parse(frame)
    assert [r.vehicle_number for r in parsed.collect()] == [8]
    assert parsed.select(fuel.plain_number(parsed.total_fuel).alias("t")).first().t == "0.0005"


def test_fuel_economy_keeps_tickets_without_a_vehicle(spark):
    """Made-up tickets: only the pooled vehicles 2 and 3 are left out."""
    rows = [(v, 100 * i, 10.0, i) for v in (None, "2", "3", "2001") for i in (1, 2)]
    tickets = spark.createDataFrame(rows, "vehicle_number string, odometer long, total_fuel double, line_no long").selectExpr(
        "*", "'f.csv' as file_name", "timestamp_ntz'2024-01-03 00:00:00' + make_dt_interval(line_no) as pump_time")
    found = {r.vehicle_number: (r.tickets, r.miles, r.mpg) for r in fuel.vehicle_fuel_economy(tickets).collect()}
    assert found == {None: (2, 100, 10.0), "2001": (2, 100, 10.0)}


def test_no_task_sorts_a_month_of_stop_times(spark, sf0001, tmp_path, monkeypatch):
    """Each trip file is written by as many tasks as its rows need."""
    shared = {}
    monkeypatch.setattr(stops, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(gtfs, "write_day_files", lambda rows, path, col, days, name, order, tasks: shared.update({name(days[0]): tasks}))
    extract.operated_service_gtfs(spark, sf0001, str(tmp_path))
    assert {name.split("/")[1] for name, tasks in shared.items() if tasks} == {"trips.txt", "stop_times.txt"}
    assert max(t for t in shared.values() if t) > 8
