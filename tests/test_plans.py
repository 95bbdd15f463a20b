"""Plan checks: no Python UDF, no nested-loop or cartesian join, no single-partition exchange."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from busyard.jobs import extract, fuel, payroll, stops
from busyard.operators import fuel as fuel_ops
from busyard.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition")

PURE_JOBS = [
    getattr(stops, n) for n in (
        "in_service_stop_mileage", "trip_service_attributes", "stop_distance_measures", "stop_status_flags",
        "trip_ridership_totals", "segment_passenger_miles", "trip_passenger_miles", "apc_imputed_counts",
        "stop_headways", "vehicle_trip_chain", "vehicle_daily_mileage", "point_gps_offsets", "route_daily_ridership",
        "stop_period_boardings", "busiest_stops_daily_top10", "on_time_performance", "wheelchair_lift_usage",
        "operator_daily_span", "dwell_time_quantiles", "segment_run_time_quantiles",
        "distinct_operators_per_line_approx", "late_sensor_uploads", "valid_version_overlaps",
        "unmatched_dimension_days", "stop_seated_capacity", "crowded_stop_visits", "trip_pattern_mismatch",
    )
] + [extract.stop_event_extract] + [
    getattr(fuel, n) for n in (
        "ticket_csv_parse", "fuel_ticket_cleaning", "fuel_file_manifest", "fuel_by_tank_daily",
        "vehicle_fuel_economy", "fuel_ticket_quarantine",
    )
] + [
    getattr(payroll, n) for n in (
        "shift_day_assignment", "missed_punch_report", "shift_boundary_blocks", "labor_within_shifts",
        "labor_cost_allocation", "labor_hours_by_cost_center", "labor_week_split", "labor_outside_shifts",
        "overlapping_labor_entries", "unlabored_shift_time", "punch_time_offsets", "payroll_time_blocks",
    )
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda f: f.__name__)
def test_plan_has_no_slow_path(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for marker in FORBIDDEN:
        assert marker not in plan, f"{job.__name__}: {marker}"


def test_stop_scan_prunes_columns_and_pushes_day_filter(spark, sf001):
    plan = physical_plan(stops.trip_ridership_totals(spark, sf001))
    assert "ReadSchema: struct<event_no:bigint,opd_date:date,event_trip:bigint,psngr_in:bigint,psngr_out:bigint," in plan
    ranged = physical_plan(stops.stop_distance_measures(spark, sf001, "2024-01-01", "2024-01-07"))
    assert "GreaterThanOrEqual(opd_date,2024-01-01)" in ranged and "LessThanOrEqual(opd_date,2024-01-07)" in ranged


def test_stop_rows_shuffle_once_for_trip_windows(spark, sf001):
    # Dedup, trip join and trip windows share one hash partitioning of the stop rows.
    plan = physical_plan(stops.trip_ridership_totals(spark, sf001))
    assert plan.count("Exchange hashpartitioning(opd_date") + plan.count("hashpartitioning(opd_date") >= 1
    body = plan.split("\n\n")[0]
    assert body.count("Exchange") == 1


def test_ticket_parse_uses_no_python(spark, sf001):
    from busyard.sources.tables import Tables

    plan = physical_plan(fuel_ops.ticket_records(Tables(spark, sf001).fuel_ticket_lines))
    assert "Python" not in plan
