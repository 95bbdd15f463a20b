"""Small hand-built cases with values worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from busyard import schemas
from busyard.functions.calendar import iso_local, time_period
from busyard.operators import fuel, stops
from busyard.plans import payroll
from busyard.sources.workbook import workbook_fragments, write_xml_workbooks

DAY = dt.date(2024, 1, 15)  # a Monday observed as a holiday


def frame(spark, schema, rows):
    full = [{**{f.name: None for f in schema.fields}, **r} for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def one_trip(spark):
    visit = dict(opd_date=DAY, event_trip=77, act_dwelltime=5, psngr_in=1, psngr_out=0, point_code="P", point_action="O")
    visits = frame(spark, schemas.STOP_VISITS, [
        dict(visit, event_no=1, point_id=10, point_role="T", nom_meters=1000, load=5, nom_arr_time=90000, act_arr_time=90010, act_dep_time=90020),
        dict(visit, event_no=2, point_id=20, point_role="T", nom_meters=2000, load=7, nom_arr_time=90300, act_arr_time=90310, act_dep_time=90320),
        dict(visit, event_no=3, point_id=30, point_role=None, nom_meters=0, load=0, nom_arr_time=90600, act_arr_time=90610, act_dep_time=90620),
    ])
    operators = frame(spark, schemas.STOP_OPERATORS, [
        dict(opd_date=DAY, event_no_trip=77, act_dep_time=t, employee_id=501) for t in (90020, 90320, 90620)
    ])
    recv = dt.datetime(2024, 1, 16, 1, 0)
    sensors = frame(spark, schemas.STOP_SENSORS, [
        dict(event_no=1, opd_date=DAY, meters=50000, gps_latitude=45.0, gps_longitude=-122.0, received_at=recv),
        dict(event_no=2, opd_date=DAY, meters=51010, gps_latitude=45.0001, gps_longitude=-122.0, received_at=recv),
        dict(event_no=3, opd_date=DAY, meters=53050, gps_latitude=45.0001, gps_longitude=-122.0001, received_at=recv),
    ])
    lo, hi = dt.date(2020, 1, 1), dt.date(2030, 1, 1)
    points = frame(spark, schemas.NETWORK_POINTS, [
        dict(point_id=p, point_name=f"p{p}", gps_latitude=45.0, gps_longitude=-122.0, valid_from=lo, valid_until=hi) for p in (10, 20, 30)
    ])
    trips = frame(spark, schemas.TRIPS, [dict(
        event_no=77, opd_date=DAY, time_grp_id=9, vehicle_id=900, line_id=500, daytype_name="Sun / Hol",
        week_day_name="Monday", day_of_week=1, trip_role="S", point_id_dep=10, point_id_end=30, block_name="101",
        direction="NB", nom_meter_pattern=3000, nom_dep_time=90000,
    )])
    names = frame(spark, schemas.NETWORK_NAMES, [
        dict(object_id=500, kind="line", short_name="4", valid_from=lo, valid_until=hi),
        dict(object_id=900, kind="vehicle", short_name="2001", valid_from=lo, valid_until=hi),
    ])
    register = frame(spark, schemas.FLEET_REGISTER, [dict(vehicle=2001, seated_capacity=38, effective_from=lo)])
    return visits, operators, sensors, points, trips, names, register


def test_one_trip_passenger_miles(one_trip):
    visits, _, sensors, *_ = one_trip
    (row,) = stops.trip_passenger_miles(visits, sensors).collect()
    assert row.passenger_miles == pytest.approx(12.0112, abs=1e-9)
    seg = {r.event_no: r.passenger_miles for r in stops.segment_passenger_miles(visits, sensors).collect()}
    assert seg == {1: pytest.approx(3.138), 2: pytest.approx(8.8732), 3: None}


def test_time_period_edges(spark):
    values = [10800, 10801, 14399, 14400, 36000, 54000, 68400, 86400, None, -5]
    df = spark.createDataFrame([(v,) for v in values], "t long")
    got = [r.p for r in df.select(time_period("t").alias("p")).collect()]
    assert got == ["EVE", "NA", "NA", "AM", "MID", "PM", "EVE", "EVE", "NA", "NA"]


def test_one_ticket_file(spark, scratch):
    lines = [
        "Fuel export, site X, printed 1/5/2024",
        "RIH,Vehicle Number,Odometer,Total Fuel,Date",
        "101,2201,1500,40.5,1/5/2024 0:07 AM",
        "101,4001,1,3.0,1/5/2024 0:30 PM",
        "101,4002,9,2.0,1/5/2024 1:00 PM",
        "103,9999,5,1.5,1/5/2024 2:00 PM",
        ",9999,5,2.5,1/5/2024 3:00 PM",
        "101,2201,1600,0.0,1/5/2024 4:00 PM",
        "101,0,0,9.0,1/5/2024 5:00 PM",
        "101,2201,x,1.0,1/5/2024 6:00 PM",
        "",
    ]
    landed = dt.datetime(2024, 1, 6, 5, 0)
    df = spark.createDataFrame(
        [("f1.csv", i + 1, text, landed) for i, text in enumerate(lines)], schemas.FUEL_TICKET_LINES
    )
    equipment = frame(spark, schemas.EQUIPMENT, [
        dict(eq_equip_no="4001", last_meter_1_reading=777, class_class_meter="MILES", asset_type="ASSET", fuel_type="E"),
        dict(eq_equip_no="4002", last_meter_1_reading=None, class_class_meter="NONE", asset_type="ASSET", fuel_type="E"),
        dict(eq_equip_no="2201", last_meter_1_reading=1, class_class_meter="MILES", asset_type="ASSET", fuel_type="D"),
    ])
    out = fuel.upload_rows(fuel.clean_tickets(df, equipment)).orderBy("line_no")
    got = [(r.vehicle_number, r.odometer, r.tank, r.total_fuel, r.date) for r in out.collect()]
    assert got == [
        ("2201", "1500", "5", "40.5", "2024-01-05 00:07:00"),
        ("4001", "777", "5", "3.0", "2024-01-05 12:30:00"),
        ("4002", "", "5", "2.0", "2024-01-05 13:00:00"),
        ("3", "", "7", "1.5", "2024-01-05 14:00:00"),
        ("2", "", "5", "2.5", "2024-01-05 15:00:00"),
    ]
    (bad,) = fuel.ticket_quarantine(df).collect()
    assert (bad.line_no, bad.reason) == (10, "odometer_not_integer")
    path = f"{scratch}/wb"
    write_xml_workbooks(workbook_fragments(out, df.select("file_name").distinct()), path)
    text = "\n".join(r.value for r in spark.read.text(f"{path}/file_name=f1.csv").collect())
    root = ET.fromstring(text)
    ns = {"ss": "urn:schemas-microsoft-com:office:spreadsheet"}
    sheet = root.findall("ss:Worksheet", ns)[1]
    table = sheet.find("ss:Table", ns)
    assert table.get("{urn:schemas-microsoft-com:office:spreadsheet}ExpandedRowCount") == "6"
    assert len(table.findall("ss:Row", ns)) == 6


def test_payroll_saturday(spark):
    sat = dt.date(2024, 1, 6)

    def at(day_offset, h, m=0):
        return dt.datetime.combine(sat + dt.timedelta(days=day_offset), dt.time(h, m))

    punches = frame(spark, schemas.CLOCK_PUNCHES, [
        dict(emp_empl_no="A", datetime_in=at(0, 18), datetime_out=at(1, 2, 30)),
        dict(emp_empl_no="B", datetime_in=at(0, 7), datetime_out=None),
        dict(emp_empl_no="C", datetime_in=at(0, 8), datetime_out=at(0, 16)),
    ])
    labor = frame(spark, schemas.LABOR_ENTRIES, [
        dict(emp_empl_no="A", lab_date=at(0, 18, 15), lab_start_datetime=at(0, 18, 15), lab_end_datetime=at(0, 22), indirect_flag="Y"),
        dict(emp_empl_no="A", lab_date=at(0, 22), lab_start_datetime=at(0, 22), lab_end_datetime=at(1, 1),
             indirect_flag="N", loc_work_order_loc="MAIN1", eq_equip_no="E99"),
        dict(emp_empl_no="B", lab_date=at(0, 7), lab_start_datetime=at(0, 7), lab_end_datetime=at(0, 10),
             loc_work_order_loc="MAIN1", eq_equip_no="E20", benchmark_task_code="310"),
        dict(emp_empl_no="B", lab_date=at(0, 11), lab_start_datetime=at(0, 11), lab_end_datetime=at(0, 14),
             loc_work_order_loc="BODY1", eq_equip_no="E20", benchmark_task_code="310"),
    ])
    equipment = frame(spark, schemas.EQUIPMENT, [
        dict(eq_equip_no="E99", class_class_meter="MILES", asset_type="ASSET", cpy_company_code="99", tax_tax_code="900"),
        dict(eq_equip_no="E20", class_class_meter="MILES", asset_type="ASSET", cpy_company_code="20", tax_tax_code="400"),
    ])
    employees = frame(spark, schemas.EMPLOYEES, [dict(emp_empl_no=e, dept_dept_code="10250") for e in "ABC"])
    rows = payroll.payroll_time_blocks(punches, labor, equipment, employees, sat, sat).orderBy("Spreadsheet Key").collect()
    got = [(r["Spreadsheet Key"], r["Employee"], r["In Date Time"][11:16], r["Out Date Time"][11:16], r["mode"], r["Cost Center"]) for r in rows]
    assert got == [
        (1, "A", "18:00", "18:14", "Mode_10", "250"),
        (2, "A", "18:15", "21:59", "Mode_10", "250"),
        (3, "A", "22:00", "23:59", "Mode_99", "247"),
        (4, "A", "00:00", "00:59", "Mode_99", "247"),
        (5, "A", "01:00", "02:30", "Mode_10", "250"),
        (6, "B", "07:00", "10:00", "Mode_20", "310"),
        (7, "B", "11:00", "13:59", "Mode_20", "400"),
        (8, "B", "14:00", "15:00", "Mode_10", "250"),
    ]
    assert rows[0]["In Date Time"] == "2024-01-06T18:00:00-08:00"
    assert {r["Date"] for r in rows} == {sat}
    assert len(rows[0]) == len(payroll.PAYROLL_COLUMNS) + 1


def spring_night(spark, tables_dir=None):
    """Made-up shift over the night of 2024-03-10, when clocks went from 02:00 to 03:00, with labor logged by clocks that did not."""
    at = lambda day, h, m=0: dt.datetime(2024, 3, day, h, m)
    line = lambda start, end: dict(emp_empl_no="A", lab_date=start, lab_start_datetime=start, lab_end_datetime=end, indirect_flag="Y")
    tables = {
        "clock_punches": [dict(emp_empl_no="A", datetime_in=at(9, 22), datetime_out=at(10, 6))],
        "labor_entries": [line(at(9, 22), at(10, 2, 10)), line(at(10, 2, 10), at(10, 2, 40)), line(at(10, 2, 51), at(10, 5))],
        "equipment": [],
        "employees": [dict(emp_empl_no="A", dept_dept_code="10250")],
    }
    frames = {name: frame(spark, schemas.TABLES[name], rows) for name, rows in tables.items()}
    if tables_dir:
        for name, rows in frames.items():
            rows.write.parquet(f"{tables_dir}/{name}.parquet")
    return frames


SPRING_BLOCKS = [
    ("2024-03-09T22:00:00-08:00", "2024-03-09T23:59:00-08:00"),
    ("2024-03-10T00:00:00-08:00", "2024-03-10T01:59:00-08:00"),
    ("2024-03-10T03:00:00-07:00", "2024-03-10T04:59:00-07:00"),
    ("2024-03-10T05:00:00-07:00", "2024-03-10T06:00:00-07:00"),
]


def test_payroll_blocks_of_the_night_clocks_go_forward(spark):
    """The skipped hour takes no time: blocks meet at the change, and the one inside it is empty."""
    rows = payroll.payroll_time_blocks(*spring_night(spark).values()).orderBy("Spreadsheet Key").collect()
    assert [(r["In Date Time"], r["Out Date Time"]) for r in rows] == SPRING_BLOCKS


def test_payroll_backfill_over_the_night_clocks_go_forward(spark, scratch):
    from busyard.jobs.payroll import payroll_blocks_backfill

    spring_night(spark, f"{scratch}/in")
    rows = payroll_blocks_backfill(spark, f"{scratch}/in", out_path=f"{scratch}/out").collect()
    assert sorted((r["In Date Time"], r["Out Date Time"]) for r in rows) == SPRING_BLOCKS


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_local_offsets_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2023, 11, 5, 1, 30),), (dt.datetime(2024, 1, 6, 18, 0, 0, 600000),), (dt.datetime(2023, 7, 1, 12),)],
            "t timestamp_ntz",
        )
        got = [r.s for r in df.select(iso_local("t").alias("s")).collect()]
        assert got == ["2023-11-05T01:30:00-08:00", "2024-01-06T18:00:01-08:00", "2023-07-01T12:00:00-07:00"]
        gap = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS t")
        with pytest.raises((PySparkException, Py4JJavaError)):
            gap.select(iso_local("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_week_split_preserves_duration(spark, sf001):
    from busyard.jobs.payroll import labor_week_split
    from busyard.sources.tables import Tables

    parts = labor_week_split(spark, sf001)
    dur = F.timestamp_diff("SECOND", "block_start", "block_end")
    got = {r.emp_empl_no: r.s for r in parts.groupBy("emp_empl_no").agg(F.sum(dur).alias("s")).collect()}
    src = (
        Tables(spark, sf001).labor_entries.where(F.col("lab_end_datetime").isNotNull())
        .select("emp_empl_no", F.col("lab_start_datetime").alias("block_start"), F.col("lab_end_datetime").alias("block_end"), "task_task_code")
        .distinct()
    )
    want = {r.emp_empl_no: r.s for r in src.groupBy("emp_empl_no").agg(F.sum(dur).alias("s")).collect()}
    assert got == want


def test_stop_range_equals_union_of_days(spark, sf001):
    from busyard.jobs.extract import stop_event_extract

    days = [dt.date(2023, 11, 4), dt.date(2023, 11, 5), dt.date(2023, 11, 6)]
    whole = sorted(map(tuple, stop_event_extract(spark, sf001, days[0], days[-1]).collect()))
    parts = []
    for d in days:
        parts += list(map(tuple, stop_event_extract(spark, sf001, d, d).collect()))
    assert whole == sorted(parts)


def test_midnight_clock_in_belongs_to_two_days_unless_half_open(spark):
    from busyard.operators.timekeeping import shift_day_assignment

    punches = frame(spark, schemas.CLOCK_PUNCHES, [
        dict(emp_empl_no="0042", datetime_in=dt.datetime(2024, 1, 9, 0, 0), datetime_out=dt.datetime(2024, 1, 9, 8, 0)),
        dict(emp_empl_no="0042", datetime_in=None, datetime_out=dt.datetime(2024, 1, 10, 8, 0)),
        dict(emp_empl_no="0042", datetime_in=None, datetime_out=None),
    ])
    both = sorted((r.work_date, r.missed_clockin) for r in shift_day_assignment(punches).collect())
    assert both == [(dt.date(2024, 1, 8), 0), (dt.date(2024, 1, 9), 0), (dt.date(2024, 1, 9), 1), (dt.date(2024, 1, 10), 1)]
    half = sorted((r.work_date, r.missed_clockin) for r in shift_day_assignment(punches, half_open=True).collect())
    assert half == [(dt.date(2024, 1, 9), 0), (dt.date(2024, 1, 10), 1)]
    eight_and_half = shift_day_assignment(punches, shift_hours=8.5).where("missed_clockin = 1").first()
    assert eight_and_half.shift_in == dt.datetime(2024, 1, 9, 23, 30)


def test_every_workbook_parses_and_counts_its_tickets(spark, sf001, scratch):
    import os

    from busyard.jobs.fuel import fuel_ticket_cleaning, fuel_workbook_render

    fuel_workbook_render(spark, sf001, out_path=f"{scratch}/wb")
    tickets = {}
    for r in fuel_ticket_cleaning(spark, sf001).collect():
        tickets[r.file_name] = tickets.get(r.file_name, 0) + 1
    ns = {"ss": "urn:schemas-microsoft-com:office:spreadsheet"}
    folders = [d for d in os.listdir(f"{scratch}/wb") if d.startswith("file_name=")]
    assert folders
    for folder in folders:
        name = folder.split("=", 1)[1]
        text = "\n".join(r.value for r in spark.read.text(f"{scratch}/wb/{folder}").collect())
        table = ET.fromstring(text).findall("ss:Worksheet", ns)[1].find("ss:Table", ns)
        rows = table.findall("ss:Row", ns)
        assert len(rows) == tickets.get(name, 0) + 1
        assert table.get("{urn:schemas-microsoft-com:office:spreadsheet}ExpandedRowCount") == str(len(rows))


def test_cleaning_and_punch_jobs_write_their_side_outputs(spark, sf001, scratch):
    import os

    from busyard.jobs.fuel import fuel_ticket_cleaning, fuel_ticket_quarantine, ticket_csv_parse
    from busyard.jobs.payroll import missed_punch_report, punches_without_times

    fuel_ticket_cleaning(spark, sf001, out_path=f"{scratch}/clean").count()
    lines = spark.read.schema(schemas.FUEL_TICKET_LINES).parquet(f"{sf001}/fuel_ticket_lines.parquet")
    files = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(f"{scratch}/clean/workbooks") if "=" in d} == files
    q_schema = "landed_at timestamp_ntz, line_no long, line string, reason string, file_name string"
    first_q = spark.read.schema(q_schema).parquet(f"{scratch}/clean/quarantine")
    all_q = fuel_ticket_quarantine(spark, sf001)
    assert first_q.count() <= all_q.count()
    ticket_csv_parse(spark, sf001, out_path=f"{scratch}/parse").count()
    parse_q = spark.read.schema(q_schema).parquet(f"{scratch}/parse/quarantine")
    assert parse_q.where("reason = 'date_unparseable'").count() == 0
    missed_punch_report(spark, sf001, out_path=f"{scratch}/punch").count()
    apart = spark.read.option("header", "true").csv(f"{scratch}/punch/punches_without_times")
    assert apart.count() == punches_without_times(spark, sf001).count()


def test_headways_carry_across_empty_hours_and_null_direction(spark):
    from busyard.operators.stops import stop_headways

    day = dt.date(2024, 1, 9)
    base = dict(opd_date=day, act_arr_time=0, act_dwelltime=0, load=0, psngr_in=0, psngr_out=0, point_id=5)
    visits = frame(spark, schemas.STOP_VISITS, [
        dict(base, event_no=1, event_trip=1, act_dep_time=3000),
        dict(base, event_no=2, event_trip=2, act_dep_time=3000),
        dict(base, event_no=3, event_trip=3, act_dep_time=9000),
        dict(base, event_no=4, event_trip=4, act_dep_time=90000),
        dict(base, event_no=5, event_trip=5, act_dep_time=4000),
    ])
    trip = dict(opd_date=day, line_id=7, trip_role="S", direction="NB", time_grp_id=1, vehicle_id=1, daytype_name="Weekday",
                week_day_name="Tuesday", day_of_week=2, point_id_dep=5, point_id_end=6, block_name="1", nom_dep_time=0)
    trips = frame(spark, schemas.TRIPS, [dict(trip, event_no=i) for i in (1, 2, 3, 4)] + [dict(trip, event_no=5, direction=None)])
    got = {r.event_no: r.headway for r in stop_headways(visits, trips).collect()}
    assert got == {1: None, 2: 0, 3: 6000, 4: 81000, 5: None}
