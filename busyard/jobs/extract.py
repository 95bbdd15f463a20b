"""Stop-extract jobs: the 28-column extract, its validation, landing and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard import schemas
from busyard.operators import fleet, snapshots
from busyard.operators.quality import validate_contract
from busyard.plans import corrections, gtfs
from busyard.plans import stop_extract as plan
from busyard.session import scratch_path
from busyard.sources.csv import write_csv_extract, write_day_files
from busyard.sources.tables import Tables, read_table


def stop_event_extract(spark: SparkSession, tables_dir: str, start=None, end=None, effective: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.stop_event_extract(
        t.stop_visits, t.stop_operators, t.stop_sensors, t.network_points, t.trips, t.network_names, t.fleet_register,
        start, end, effective,
    )


def write_stop_extract(
    spark: SparkSession, tables_dir: str, path: str, run_date, start=None, end=None
) -> str:
    """Write the extract of [start, end] as CSV part files under ``path/run_date=<run_date>/``."""
    return write_csv_extract(stop_event_extract(spark, tables_dir, start, end), path, run_date=run_date)


#: Days that late sensor uploads are waited for before a service day is extracted.
SETTLING_DAYS = 5


def stop_extract_daily_files(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None, out_path: str | None = None
) -> DataFrame:
    """Write ``stop_extract_<run date>.csv`` for every run date from ``start`` to ``end`` and list the files.

    A run date extracts the service day five days earlier.  Without bounds, all
    service days of the stop table are extracted.  A day without rows gets a
    file with the header alone; files of other run dates are left as they are.
    """
    t = Tables(spark, tables_dir)
    lag = dt.timedelta(days=SETTLING_DAYS)
    if start is None or end is None:
        span = t.stop_visits.agg(F.min("opd_date").alias("first"), F.max("opd_date").alias("last")).first()
        if span["first"] is None:
            return spark.createDataFrame([], "run_date date, service_date date, file_name string, rows long")
        start, end = start or span["first"] + lag, end or span["last"] + lag
    run_dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    rows = plan.stop_event_extract(
        t.stop_visits, t.stop_operators, t.stop_sensors, t.network_points, t.trips, t.network_names, t.fleet_register,
        start - lag, end - lag, every_match=True,
    ).withColumn("run_date", F.date_add("SERVICE_DATE", SETTLING_DAYS))
    listed = write_day_files(
        rows, out_path or scratch_path(spark, "stop-extract-files"), "run_date", run_dates,
        lambda day: f"stop_extract_{day}.csv", ["VEHICLE_NUMBER", "LEAVE_TIME", "TRIP_NUMBER"],
    )
    return listed.select(
        "run_date", F.date_sub("run_date", SETTLING_DAYS).alias("service_date"),
        F.concat(F.lit("stop_extract_"), F.col("run_date").cast("string"), F.lit(".csv")).alias("file_name"), "rows",
    )


def stop_extract_validation(
    spark: SparkSession, tables_dir: str, extract_path: str | None = None, start=None, end=None
) -> DataFrame:
    """Check a written extract (read back as text) against its 28-column contract, per column.

    Without ``extract_path`` the extract of [start, end] is written to a fresh
    folder under the checkpoint root first.
    """
    if extract_path is None:
        extract_path = write_csv_extract(
            stop_event_extract(spark, tables_dir, start, end), scratch_path(spark, "stop-extract")
        )
    written = spark.read.option("header", "true").option("inferSchema", "false").csv(extract_path)
    return validate_contract(written, schemas.STOP_EXTRACT_LAYOUT, source=extract_path)


def stop_visits_day_slice(
    spark: SparkSession, tables_dir: str, start=None, end=None, out_path: str | None = None
) -> DataFrame:
    """Land the stop rows of [start, end] partitioned by service day, and return the landed rows.

    The source is read with its declared schema and the day filter is pushed
    into the scan; rows are written under ``opd_date=<day>/`` with dynamic
    partition overwrite, so re-landing a day replaces only that day.
    """
    src = read_table(spark, tables_dir, "stop_visits")
    if start is not None:
        src = src.where(F.col("opd_date") >= F.lit(start).cast("date"))
    if end is not None:
        src = src.where(F.col("opd_date") <= F.lit(end).cast("date"))
    path = out_path or scratch_path(spark, "stop-visits")
    (
        src.repartition("opd_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("opd_date")
        .parquet(path)
    )
    landed = spark.read.schema(schemas.STOP_VISITS).parquet(path)
    return landed.select(*schemas.STOP_VISITS.fieldNames())


def fleet_vehicle_register(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the fourteen-column register as a CSV extract and return the register rows."""
    reg = fleet.vehicle_register(Tables(spark, tables_dir).fleet_register)
    write_csv_extract(reg, out_path or scratch_path(spark, "fleet-register"), single_file=True)
    return reg


def line_snapshot(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every line version as a CSV snapshot and return the rows."""
    lines = snapshots.line_snapshot(Tables(spark, tables_dir).network_names)
    write_csv_extract(lines, out_path or scratch_path(spark, "line-snapshot"), single_file=True)
    return lines


def stop_extract_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips to send again because readings came or changed after their extract ran."""
    t = Tables(spark, tables_dir)
    return corrections.stop_extract_corrections(
        t.stop_visits, t.stop_operators, t.stop_sensors, t.network_points, t.trips, t.network_names
    )


def operated_service_gtfs(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the service as it ran as one GTFS feed per month, and return its stop times."""
    t = Tables(spark, tables_dir)
    return gtfs.publish_operated_service(
        t.stop_visits, t.trips, t.network_points, t.network_names, out_path or scratch_path(spark, "gtfs")
    )
