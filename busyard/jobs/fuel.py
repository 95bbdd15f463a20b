"""Fuel-ticket jobs: parsing, cleaning, manifests, summaries and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busyard.operators import costs, fleet, fuel, fuel_checks
from busyard.session import checkpoint_root, scratch_path
from busyard.sources.tables import Tables
from busyard.sources.workbook import read_workbook_rows, workbook_fragments, write_xml_workbooks


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Rejected records, one folder per source file, replaced per file on rerun."""
    (
        quarantine.repartition("file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name").parquet(path)
    )


def ticket_csv_parse(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed records of every landed copy; rejected records are written to ``out_path/quarantine``."""
    lines = Tables(spark, tables_dir).fuel_ticket_lines
    out = out_path or scratch_path(spark, "ticket-parse")
    write_quarantine(fuel.ticket_quarantine(lines, check_date=False), f"{out}/quarantine")
    return fuel.ticket_csv_parse(lines)


def fuel_ticket_cleaning(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Upload-ready tickets of each file's first copy.

    Also writes, under ``out_path`` (a fresh folder by default), the
    quarantined records of those copies and one loader workbook per file.
    """
    t = Tables(spark, tables_dir)
    first = fuel.earliest_copies(t.fuel_ticket_lines)
    rows = fuel.upload_rows(fuel.clean_tickets(t.fuel_ticket_lines, t.equipment))
    out = out_path or scratch_path(spark, "fuel-cleaning")
    write_quarantine(fuel.ticket_quarantine(first), f"{out}/quarantine")
    write_xml_workbooks(workbook_fragments(rows, first.select("file_name").distinct()), f"{out}/workbooks")
    return rows


def fuel_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuel.fuel_file_manifest(Tables(spark, tables_dir).fuel_ticket_lines)


def fuel_by_tank_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fuel.fuel_by_tank_daily(fuel.clean_tickets(t.fuel_ticket_lines, t.equipment))


def vehicle_fuel_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fuel.vehicle_fuel_economy(fuel.clean_tickets(t.fuel_ticket_lines, t.equipment))


def electric_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.electric_vehicles(Tables(spark, tables_dir).equipment)


def metered_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.metered_vehicles(Tables(spark, tables_dir).equipment)


def write_fuel_workbooks(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> str:
    """Write one loader workbook per ticket file; returns their folder, a fresh one by default."""
    t = Tables(spark, tables_dir)
    lines = t.fuel_ticket_lines
    rows = fuel.upload_rows(fuel.clean_tickets(lines, t.equipment))
    files = fuel.earliest_copies(lines).select("file_name").distinct()
    path = out_path or scratch_path(spark, "fuel-workbooks")
    write_xml_workbooks(workbook_fragments(rows, files), path)
    return path


def fuel_workbook_render(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one loader workbook per ticket file and return the written text lines."""
    return spark.read.text(write_fuel_workbooks(spark, tables_dir, out_path))


def fuel_workbook_contents(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the loader's workbooks, read them back and return every row of their data sheets."""
    return read_workbook_rows(spark, write_fuel_workbooks(spark, tables_dir, out_path))


def fuel_ticket_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records of every landed copy with file, landing time, line number, text and reason."""
    return fuel.ticket_quarantine(Tables(spark, tables_dir).fuel_ticket_lines)


def fuel_odometer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's odometer beside the vehicle's last reading on the road before fueling."""
    t = Tables(spark, tables_dir)
    return fuel_checks.fuel_odometer_check(
        fuel.clean_tickets(t.fuel_ticket_lines, t.equipment), fleet.electric_vehicles(t.equipment),
        t.stop_visits, t.stop_sensors, t.trips, t.network_names,
    )


def _use_and_scorecard(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    # Few columns per trip; saved, as sums by vehicle and by line both start from them.
    use = costs.trip_use(t.stop_visits, t.stop_sensors, t.trips, t.network_names).checkpoint()
    tickets = fuel.clean_tickets(t.fuel_ticket_lines, t.equipment)
    return use, costs.vehicle_monthly_scorecard(use, tickets, t.labor_entries, t.network_names)


def vehicle_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles, fuel and maintenance labor per bus and month."""
    return _use_and_scorecard(spark, tables_dir)[1]


def line_resource_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel and maintenance labor per line and month, divided by the miles each bus ran there."""
    return costs.line_resource_use(*_use_and_scorecard(spark, tables_dir))
