"""Video events placed on trips, and published GTFS feeds."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pytest

from busyard import schemas
from busyard.jobs import extract
from busyard.operators.event_places import video_event_places
from busyard.plans.gtfs import broken_ids, operated_stop_times, publish_operated_service

DAY = dt.date(2024, 1, 5)


def _table(spark, schema, rows):
    return spark.createDataFrame([{f: row.get(f) for f in schema.fieldNames()} for row in rows], schema)


def _stop(trip, no, point, arrival, departure):
    return {"event_no": no, "opd_date": DAY, "event_trip": trip, "point_id": point, "act_arr_time": arrival, "act_dep_time": departure}


def test_events_find_the_trip_that_started_last(spark):
    """A made-up bus: trip 1 runs past midnight, trip 2 starts while it still runs."""
    stops = [_stop(1, 1, 10, 82_800, 82_810), _stop(1, 2, 20, 90_000, 90_060), _stop(2, 3, 30, 86_000, 86_010), _stop(2, 4, 40, 87_000, 87_000)]
    trips = [{"event_no": n, "opd_date": DAY, "line_id": n * 100, "vehicle_id": 9, "trip_role": "E"} for n in (1, 2)]
    versions = [{"object_id": 9, "kind": kind, "short_name": name, "valid_from": DAY, "valid_until": DAY} for kind, name in (("vehicle", "2001"), ("line", "2002"))]
    midnight = 1_704_441_600  # 2024-01-05 00:00 in Los Angeles
    at = {1: 82_799, 2: 82_800, 3: 86_400, 4: 87_001, 5: 90_060, 6: 90_061}
    log = [{"event_log_id": i, "site_name": "2001", "event_start": midnight + s, "fetched_at": dt.datetime(2024, 1, 7)} for i, s in at.items()]
    log.append({**log[1], "event_start": 0, "fetched_at": dt.datetime(2024, 1, 6)})
    log.append({**log[1], "event_log_id": 7, "site_name": "2002"})
    found = video_event_places(
        _table(spark, schemas.VIDEO_EVENT_LOG, log), _table(spark, schemas.TRIPS, trips), _table(spark, schemas.STOP_VISITS, stops),
        _table(spark, schemas.NETWORK_NAMES, versions),
    ).collect()
    places = {r.event_log_id: (r.event_trip, r.line_id, r.point_id, r.seconds_since) for r in found}
    nowhere = (None,) * 4
    assert places == {
        1: nowhere, 2: (1, 100, 10, 0), 3: (2, 200, 30, 400), 4: (1, 100, 10, 4_201), 5: (1, 100, 20, 60), 6: nowhere, 7: nowhere,
    }
    assert {r.event_log_id: r.local_time for r in found}[3] == dt.datetime(2024, 1, 6)


def test_times_never_run_backwards(spark):
    stops = [_stop(1, 1, 10, -30, -5), _stop(1, 2, 20, 90_100, 90_000), _stop(1, 3, 10, 90_050, 90_200), _stop(1, 4, 99, 1, 1), _stop(2, 5, 10, 1, 1)]
    trips = [{"event_no": n, "opd_date": DAY, "line_id": 7, "trip_role": "S"} for n in (1, 2)]
    points = [{"point_id": p, "point_name": "P", "valid_from": DAY, "valid_until": DAY} for p in (10, 20)]
    tables = [_table(spark, schemas.STOP_VISITS, stops * 2), _table(spark, schemas.TRIPS, trips), _table(spark, schemas.NETWORK_POINTS, points)]
    rows = sorted(operated_stop_times(*tables).collect(), key=lambda r: r.stop_sequence)
    assert [(r.trip_id, r.stop_id, r.arrival_time, r.departure_time) for r in rows] == [
        ("1", "10", "00:00:00", "00:00:00"), ("1", "20", "25:01:40", "25:01:40"), ("1", "10", "25:01:40", "25:03:20"),
    ]


def _read(file: Path) -> list[dict]:
    with file.open(newline="") as lines:
        return list(csv.DictReader(lines))


def test_feeds_are_complete(spark, odd_dir, scratch):
    returned = extract.operated_service_gtfs(spark, odd_dir, scratch).count()
    total = 0
    for feed in sorted(Path(scratch).glob("????-??")):
        files = {p.stem: _read(p) for p in feed.glob("*.txt")}
        assert set(files) == {"agency", "stops", "routes", "trips", "stop_times", "calendar_dates"}
        ids = lambda name, column: [row[column] for row in files[name]]
        for column, home, user in [
            ("agency_id", "agency", "routes"), ("stop_id", "stops", "stop_times"), ("route_id", "routes", "trips"),
            ("service_id", "calendar_dates", "trips"), ("trip_id", "trips", "stop_times"),
        ]:
            assert len(set(ids(home, column))) == len(ids(home, column)) and set(ids(user, column)) == set(ids(home, column))
        assert all(row["date"].startswith(feed.name.replace("-", "")) for row in files["calendar_dates"])
        total += len(files["stop_times"])
    assert total == returned > 0


def test_nothing_is_published_with_broken_ids(spark, odd_dir, scratch):
    """The agency is left without an ID on purpose."""
    t = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("stop_visits", "trips", "network_points", "network_names")}
    with pytest.raises(ValueError, match="agency_id"):
        publish_operated_service(*t.values(), f"{scratch}/feeds", {"agency_id": None, "agency_name": "A"})
    assert not Path(scratch, "feeds").exists()


def test_broken_ids_are_found(spark):
    ids = lambda *rows: spark.createDataFrame([(DAY, *r) for r in rows], "feed date, agency_id string, stop_id string, route_id string, service_id string, trip_id string")
    good, bad = ("a", "s", "r", "d", "t"), ("a", "x", "r", "d", "t")
    names = ["agency", "stops", "routes", "trips", "stop_times", "calendar_dates"]
    assert broken_ids({name: ids(good) for name in names}).count() == 0
    files = {name: ids(good, good) if name == "routes" else ids(bad if name == "stop_times" else good) for name in names}
    assert {(r.column, r.id, r.definitions) for r in broken_ids(files).collect()} == {("stop_id", "x", 0), ("route_id", "r", 2)}
