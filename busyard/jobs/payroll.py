"""Maintenance timekeeping and payroll jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.operators import timekeeping as tk
from busyard.plans import payroll
from busyard.session import scratch_path
from busyard.sources.csv import write_csv_extract, write_daily_csv
from busyard.sources.tables import Tables


def shift_day_assignment(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return tk.shift_day_assignment(Tables(spark, tables_dir).clock_punches, start, end)


def missed_punch_report(
    spark: SparkSession, tables_dir: str, start=None, end=None, out_path: str | None = None
) -> DataFrame:
    """Owned and missed punches per employee and payroll day.

    Punch rows with neither time belong to no day; their count per employee
    is written apart, as CSV under ``out_path/punches_without_times``.
    """
    punches = Tables(spark, tables_dir).clock_punches
    out = out_path or scratch_path(spark, "missed-punches")
    write_csv_extract(tk.punches_without_times(punches), f"{out}/punches_without_times", single_file=True)
    return tk.missed_punch_report(punches, start, end)


def shift_boundary_blocks(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tk.shift_boundary_blocks(tk.shift_day_assignment(t.clock_punches, start, end), t.employees)


def _shifts_and_labor(t: Tables, start, end) -> tuple[DataFrame, DataFrame]:
    """The range's completed shifts and the labor dated near them."""
    shifts = tk.shift_day_assignment(t.clock_punches, start, end)
    whole = start is None and end is None
    return shifts, t.labor_entries if whole else tk.labor_near(t.labor_entries, shifts)


def labor_within_shifts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return tk.labor_within_shifts(*_shifts_and_labor(Tables(spark, tables_dir), start, end)).select(
        "work_date", "emp_empl_no", "shift_in", "shift_out", "lab_start_datetime", "lab_end_datetime"
    )


def labor_cost_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tk.allocate_labor_cost(t.labor_entries, t.equipment, t.employees).select(
        "emp_empl_no", "lab_start_datetime", "lab_end_datetime", "mode", "cost_center", "mode_label"
    )


def labor_hours_by_cost_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tk.labor_hours_by_cost_center(t.labor_entries, t.equipment, t.employees)


def labor_week_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.labor_week_split(Tables(spark, tables_dir).labor_entries)


def labor_outside_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tk.labor_outside_shifts(t.clock_punches, t.labor_entries)


def overlapping_labor_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.overlapping_labor_entries(Tables(spark, tables_dir).labor_entries)


def unlabored_shift_time(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return tk.unlabored_shift_time(*_shifts_and_labor(Tables(spark, tables_dir), start, end))


def punch_time_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.punch_time_offsets(Tables(spark, tables_dir).clock_punches)


def payroll_time_blocks(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.payroll_time_blocks(t.clock_punches, t.labor_entries, t.equipment, t.employees, start, end).drop(
        "work_date"
    )


def payroll_blocks_by_employee_week(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Payroll blocks and hours per employee and payroll week, to check the week split end to end."""
    t = Tables(spark, tables_dir)
    return payroll.blocks_by_employee_week(
        payroll.costed_blocks(t.clock_punches, t.labor_entries, t.equipment, t.employees, start, end)
    )


def payroll_blocks_backfill(
    spark: SparkSession, tables_dir: str, start=None, end=None, out_path: str | None = None
) -> DataFrame:
    """Write one payroll CSV per day of the range and return what was written.

    A rerun over some days replaces only those days' files.
    """
    t = Tables(spark, tables_dir)
    blocks = payroll.payroll_time_blocks(t.clock_punches, t.labor_entries, t.equipment, t.employees, start, end)
    path = out_path or scratch_path(spark, "payroll-blocks")
    write_daily_csv(blocks, path, "work_date", ["Spreadsheet Key"])
    return spark.read.option("header", "true").csv(path).withColumn("work_date", F.col("work_date").cast("date"))


def punches_without_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punch rows with neither clock-in nor clock-out per employee (owned by no payroll day)."""
    return tk.punches_without_times(Tables(spark, tables_dir).clock_punches)
