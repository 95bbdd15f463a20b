"""Dashboard snapshots: filtered copies of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_rows(df: DataFrame, equals: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """The whole table, or the rows whose columns equal given values exactly."""
    for name, value in (equals or {}).items():
        df = df.where(F.col(name) == F.lit(value))
    return df.select(*columns) if columns else df


def line_snapshot(network_names: DataFrame) -> DataFrame:
    """Every line version, unchanged."""
    return network_names.where(F.col("kind") == "line").select(
        F.col("object_id").alias("line_id"), "short_name", "valid_from", "valid_until"
    )


def employee_lookup(employees: DataFrame, emp_empl_no: str) -> DataFrame:
    """The department record of one employee (exact text match; leading zeros count)."""
    return lookup_rows(employees, {"emp_empl_no": emp_empl_no}, ["emp_empl_no", "dept_dept_code"])


def vehicle_trip_sample(trips: DataFrame, vehicle_id, n: int = 1000) -> DataFrame:
    """Up to ``n`` trips of one vehicle, six columns.

    Ordering by day and trip number makes the sample repeatable; Spark runs
    ``orderBy().limit()`` as a per-partition top-k, never a full sort.
    """
    return (
        trips.where(F.col("vehicle_id") == F.lit(vehicle_id))
        .select("event_no", "opd_date", "line_id", "block_name", "nom_dep_time", "trip_role")
        .orderBy("opd_date", "event_no")
        .limit(n)
    )


def busiest_vehicle(trips: DataFrame) -> DataFrame:
    """One-row frame naming the vehicle with the most trips (ties: lowest id)."""
    return trips.groupBy("vehicle_id").count().orderBy(F.desc("count"), "vehicle_id").limit(1).select("vehicle_id")
