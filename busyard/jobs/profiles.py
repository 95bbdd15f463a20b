"""Run metadata of the main jobs: how many records each step gave, with a short preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busyard.operators import fleet, fuel
from busyard.operators.quality import profile_steps
from busyard.plans import payroll, stop_extract
from busyard.session import scratch_path
from busyard.sources.tables import Tables


def job_step_profiles(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the main steps of the fuel, stop-extract and payroll jobs and count their records.

    Each step's result is written under ``out_path`` (a fresh folder by
    default), and up to five records of each are kept in ``out_path/previews``.
    """
    t = Tables(spark, tables_dir)
    steps = {
        "electric_vehicles": fleet.electric_vehicles(t.equipment),
        "metered_vehicles": fleet.metered_vehicles(t.equipment),
        "fuel_ticket_cleaning": fuel.upload_rows(fuel.clean_tickets(t.fuel_ticket_lines, t.equipment)),
        "fleet_vehicle_register": fleet.vehicle_register(t.fleet_register),
        "stop_event_extract": stop_extract.stop_event_rows(
            t.stop_visits, t.stop_operators, t.stop_sensors, t.network_points, t.trips, t.network_names, every_match=True
        ),
        "payroll_time_blocks": payroll.costed_blocks(t.clock_punches, t.labor_entries, t.equipment, t.employees),
    }
    out = out_path or scratch_path(spark, "step-profiles")
    profiles = profile_steps(steps, f"{out}/steps")
    profiles.write.mode("overwrite").parquet(f"{out}/previews")
    return profiles.select("step", "num_records")
