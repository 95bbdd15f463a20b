"""Tasks hold a bounded number of stop rows, however long the history is."""

from __future__ import annotations

import re

import pytest

from busyard.jobs import extract
from busyard.jobs import stops as jobs
from busyard.operators import network, stops
from busyard.sources.tables import Tables

JOBS = {
    "segment_run_time_quantiles": jobs.segment_run_time_quantiles,
    "wheelchair_lift_usage": jobs.wheelchair_lift_usage,
    "origin_destination_flows": jobs.origin_destination_flows,
    "stop_period_boardings": jobs.stop_period_boardings,
    "stop_headways": jobs.stop_headways,
    "vehicle_daily_mileage": jobs.vehicle_daily_mileage,
    "consecutive_stops": lambda spark, folder: network.consecutive_stops(Tables(spark, folder).stop_visits),
    "crowded_stop_visits": jobs.crowded_stop_visits,
    "apc_imputed_counts": jobs.apc_imputed_counts,
    "in_service_stop_mileage": jobs.in_service_stop_mileage,
    "trip_pattern_mismatch": jobs.trip_pattern_mismatch,
    "trip_ridership_totals": jobs.trip_ridership_totals,
    "stop_event_extract": extract.stop_event_extract,
}


@pytest.mark.parametrize("name", JOBS)
def test_stop_rows_are_dealt_to_as_many_tasks_as_they_need(spark, sf0001, monkeypatch, capsys, name):
    monkeypatch.setattr(stops, "ROWS_PER_TASK", 50)
    tasks = -(-Tables(spark, sf0001).stop_visits.count() // 50)
    JOBS[name](spark, sf0001).explain()
    dealt = {int(n) for n in re.findall(r"hashpartitioning\(opd_date#.*?, (\d+)\), REPARTITION", capsys.readouterr().out)}
    assert tasks > 8 and dealt == {tasks}


def test_stops_of_a_route_and_point_are_dealt_to_as_many_tasks_as_they_need(spark, sf0001, monkeypatch, capsys):
    monkeypatch.setattr(stops, "ROWS_PER_TASK", 50)
    tasks = -(-Tables(spark, sf0001).stop_visits.count() // 50)
    jobs.apc_imputed_counts(spark, sf0001).explain()
    dealt = re.findall(r"hashpartitioning\(opd_date#\d+, route#\d+, point_id#\d+L, (\d+)\)", capsys.readouterr().out)
    assert {int(n) for n in dealt} == {tasks}
