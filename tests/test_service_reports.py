"""As-of joins, rider flows and peaks against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from busyard.jobs import stops as jobs
from busyard.operators.asof import as_of_join
from busyard.operators.flows import origin_destination_flows
from busyard.operators.service import peak_running
from busyard.schemas import STOP_VISITS, TRIPS
from busyard.sources.tables import Tables


def _flows(visits, trips):
    """Riders carried from stop to stop, trip by trip; also the alightings capped at those aboard."""
    lines = {(t.opd_date, t.event_no): t.line_id for t in trips if t.trip_role == "S"}
    stops = defaultdict(dict)
    for v in visits:
        if (v.opd_date, v.event_trip) in lines:
            stops[v.opd_date, v.event_trip][v.event_no] = v
    flows, alighted = defaultdict(float), defaultdict(int)
    for trip, events in stops.items():
        aboard: list[list] = []
        for _, v in sorted(events.items()):
            total = round(sum(n for _, n in aboard))
            out = min(max(v.psngr_out, 0), total)
            alighted[lines[trip]] += out
            for origin in aboard if out else []:
                flows[lines[trip], origin[0], v.point_id] += origin[1] * out / total
                origin[1] -= origin[1] * out / total
            aboard.append([v.point_id, max(v.psngr_in, 0)])
    return {k: n for k, n in flows.items() if n > 1e-9}, alighted


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_flows_match_riders_carried_along(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    t = Tables(spark, tables_dir)
    expected, alighted = _flows(t.stop_visits.collect(), t.trips.collect())
    found = {(r.line_id, r.from_point, r.to_point): r.passengers for r in jobs.origin_destination_flows(spark, tables_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], rel=1e-9) for k in expected)
    for line, total in alighted.items():
        assert sum(n for k, n in found.items() if k[0] == line) == pytest.approx(total)


def test_flows_of_one_trip(spark):
    day = dt.date(2024, 1, 5)
    stop = lambda no, point, on, off: {"event_no": no, "opd_date": day, "event_trip": 1, "point_id": point, "psngr_in": on, "psngr_out": off}
    rows = [stop(1, 10, 6, 3), stop(2, 20, 4, 2), stop(2, 20, 4, 2), stop(3, 30, 0, 4), stop(4, 40, 5, 9), stop(5, 10, 0, 2)]
    visits = spark.createDataFrame([{f: r.get(f) for f in STOP_VISITS.fieldNames()} for r in rows], STOP_VISITS)
    trips = spark.createDataFrame([{**dict.fromkeys(TRIPS.fieldNames()), "event_no": 1, "opd_date": day, "line_id": 7, "trip_role": "S"}], TRIPS)
    found = {(r.from_point, r.to_point): round(r.passengers, 9) for r in origin_destination_flows(visits, trips).collect()}
    assert found == {(10, 20): 2, (10, 30): 2, (20, 30): 2, (10, 40): 2, (20, 40): 2, (40, 10): 2}


def test_as_of_join_finds_the_latest_earlier_row(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    moment = lambda days: start + dt.timedelta(minutes=30 * rng.randrange(48 * days))
    right = [(rng.choice("abc"), moment(9), i) for i in range(60)] + [("d", None, 99)]
    left = [(i, rng.choice(["a", "b", "c", "d", None]), moment(30)) for i in range(80)] + [(0, "a", start), (0, "a", start), (81, "a", None)]
    found = as_of_join(
        spark.createDataFrame(left, "id int, k string, t timestamp_ntz").repartition(3),
        spark.createDataFrame(right, "k string, at timestamp_ntz, n int").repartition(3), "k", "t", "at",
    ).collect()
    latest = lambda k, t: max(((at, n) for key, at, n in right if key == k and at and t and at <= t), default=None)
    expected = sorted((i, k, str(t), latest(k, t)) for i, k, t in left if k)
    assert sorted((r.id, r.k, str(r.t), r.match and tuple(r.match)) for r in found) == expected


def test_peak_counts_each_vehicle_once(spark):
    rng = random.Random(5)
    spans = [(g, v, a, a + rng.randrange(8)) for g in (1, 2, None) for v in range(6) for a in rng.choices(range(40), k=5)]
    frame = spark.createDataFrame(spans, "g int, v int, a long, b long")
    running = lambda g, t: len({v for group, v, a, b in spans if group == g and a <= t <= b})
    found = {r.g: r.peak for r in peak_running(frame, ["g"], "v", "a", "b").collect()}
    assert found == {g: max(running(g, t) for t in range(50)) for g in (1, 2, None)}
