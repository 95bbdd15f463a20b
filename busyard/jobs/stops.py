"""Stop-event and ridership jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.operators import connections, dimensions, fleet, flows, ridership, service, snapshots, stops
from busyard.sources.tables import Tables


def in_service_stop_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.in_service_stop_mileage(t.stop_visits, t.stop_sensors, t.trips, t.network_names)


def trip_service_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.trip_service_attributes(t.trips, t.network_names)


def stop_distance_measures(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.stop_distance_measures(
        t.stop_visits, t.stop_operators, t.stop_sensors, t.network_points, t.trips, start, end
    )


def stop_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.stop_status_flags(t.stop_visits, t.stop_sensors, t.trips)


def trip_ridership_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.trip_ridership_totals(Tables(spark, tables_dir).stop_visits)


def segment_passenger_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.segment_passenger_miles(t.stop_visits, t.stop_sensors)


def trip_passenger_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.trip_passenger_miles(t.stop_visits, t.stop_sensors)


def apc_imputed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.apc_imputed_counts(t.stop_visits, t.stop_sensors, t.trips, t.network_names)


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.stop_headways(t.stop_visits, t.trips)


def vehicle_trip_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.vehicle_trip_chain(t.stop_visits, t.trips)


def vehicle_daily_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.vehicle_daily_mileage(t.stop_visits, t.stop_sensors, t.trips)


def point_gps_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.point_gps_offsets(t.stop_visits, t.stop_sensors, t.network_points)


def route_daily_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.route_daily_ridership(t.stop_visits, t.trips, t.network_names)


def stop_period_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.stop_period_boardings(t.stop_visits, t.trips)


def busiest_stops_daily_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.busiest_stops_daily(Tables(spark, tables_dir).stop_visits, top=10)


def on_time_performance(spark: SparkSession, tables_dir: str, early: int = 60, late: int = 300) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.on_time_performance(t.stop_visits, t.trips, early, late)


def wheelchair_lift_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.wheelchair_lift_usage(t.stop_visits, t.stop_sensors, t.trips)


def operator_daily_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.operator_daily_span(Tables(spark, tables_dir).stop_operators)


def dwell_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.dwell_time_quantiles(Tables(spark, tables_dir).stop_visits)


def segment_run_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.segment_run_time_quantiles(t.stop_visits, t.trips)


def distinct_operators_per_line_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.distinct_operators_per_line(t.stop_operators, t.trips)


def late_sensor_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.late_sensor_uploads(Tables(spark, tables_dir).stop_sensors)


def valid_version_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dimensions.valid_version_overlaps(t.network_points, t.network_names)


def unmatched_dimension_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ds = stops.distinct_stops(t.stop_visits, by=("opd_date", "event_no"))
    return dimensions.unmatched_dimension_days(ds, t.trips, t.network_points, t.network_names)


def stop_seated_capacity(spark: SparkSession, tables_dir: str, effective: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet.stop_seated_capacity(t.stop_visits, t.trips, t.network_names, t.fleet_register, effective)


def crowded_stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet.crowded_stop_visits(t.stop_visits, t.trips, t.network_names, t.fleet_register)


def vehicle_trip_sample(spark: SparkSession, tables_dir: str, vehicle_id=None, n: int = 1000) -> DataFrame:
    """Trips of one vehicle; without a vehicle id, the vehicle with the most trips."""
    t = Tables(spark, tables_dir)
    if vehicle_id is not None:
        return snapshots.vehicle_trip_sample(t.trips, vehicle_id, n)
    chosen = t.trips.join(snapshots.busiest_vehicle(t.trips), "vehicle_id", "left_semi")
    return (
        chosen.select("event_no", "opd_date", "line_id", "block_name", "nom_dep_time", "trip_role")
        .orderBy("opd_date", "event_no")
        .limit(n)
    )


def employee_lookup(spark: SparkSession, tables_dir: str, emp_empl_no: str | None = None) -> DataFrame:
    """One employee's record; without a number, the lowest employee number on file."""
    t = Tables(spark, tables_dir)
    if emp_empl_no is not None:
        return snapshots.employee_lookup(t.employees, emp_empl_no)
    first = t.employees.agg(F.min("emp_empl_no").alias("emp_empl_no"))
    return t.employees.join(first, "emp_empl_no", "left_semi").select("emp_empl_no", "dept_dept_code")


def trip_pattern_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops.trip_pattern_mismatch(t.stop_visits, t.trips)


def duplicate_operator_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridership.duplicate_operator_departures(Tables(spark, tables_dir).stop_operators)


def stops_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ridership.stops_without_readings(t.stop_visits, t.stop_sensors)


def network_version_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop points, lines and vehicles with at most one version on any day."""
    t = Tables(spark, tables_dir)
    return dimensions.network_version_timeline(t.network_points, t.network_names)


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated riders between stop points, per line."""
    t = Tables(spark, tables_dir)
    return flows.origin_destination_flows(t.stop_visits, t.trips)


def monthly_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service supplied and consumed per month and type of service."""
    t = Tables(spark, tables_dir)
    return service.monthly_service_report(t.stop_visits, t.stop_sensors, t.trips, t.network_names, t.fleet_register)


def missed_connections(spark: SparkSession, tables_dir: str, window: int = 600) -> DataFrame:
    """How often riders changing lines missed the next scheduled bus because theirs came late."""
    t = Tables(spark, tables_dir)
    return connections.missed_connections(t.stop_visits, t.trips, window)
