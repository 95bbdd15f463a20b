"""Approximate and sampled jobs against exact values computed with DuckDB."""

from __future__ import annotations

import math

from busyard.jobs import stops
from tests.compare import duck_connection


def rank_ok(values: list[int], got: int, q: float) -> bool:
    """True when some occurrence of ``got`` has a 1-based rank within q*n +/- 0.01*n (or is the nearest rank)."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    target = q * n
    nearest = {min(max(1, k), n) for k in (math.floor(target), math.ceil(target)) if abs(k - target) <= 0.5}
    return any(lo <= r <= hi for r in ranks) or bool(nearest & set(ranks))


def test_dwell_quantiles_within_rank_tolerance(spark, sf001):
    con = duck_connection(sf001)
    exact = {}
    for point, dwell in con.sql("SELECT point_id, act_dwelltime FROM (SELECT DISTINCT * FROM stop_visits)").fetchall():
        exact.setdefault(point, []).append(dwell)
    rows = stops.dwell_time_quantiles(spark, sf001).collect()
    assert {r.point_id for r in rows} == set(exact)
    for r in rows:
        values = sorted(exact[r.point_id])
        assert r.visits == len(values)
        assert rank_ok(values, r.p50, 0.5) and rank_ok(values, r.p90, 0.9)


def test_segment_run_time_median_within_rank_tolerance(spark, sf001):
    con = duck_connection(sf001)
    sql = """
    WITH s AS (SELECT DISTINCT * FROM stop_visits),
    p AS (SELECT opd_date, event_trip, point_id AS a, lead(point_id) OVER w AS b,
                 lead(act_arr_time) OVER w - act_dep_time AS run, lead(event_no) OVER w AS nxt
          FROM s WINDOW w AS (PARTITION BY opd_date, event_trip ORDER BY event_no))
    SELECT t.line_id, p.a, p.b,
      CASE WHEN (t.nom_dep_time % 86400) BETWEEN 14400 AND 35999 THEN 'AM' WHEN (t.nom_dep_time % 86400) BETWEEN 36000 AND 53999 THEN 'MID'
           WHEN (t.nom_dep_time % 86400) BETWEEN 54000 AND 68399 THEN 'PM' WHEN (t.nom_dep_time % 86400) BETWEEN 68400 AND 86399 THEN 'EVE'
           WHEN (t.nom_dep_time % 86400) BETWEEN 0 AND 10800 THEN 'EVE' ELSE 'NA' END AS tp, p.run
    FROM p JOIN trips t ON t.opd_date = p.opd_date AND t.event_no = p.event_trip WHERE p.nxt IS NOT NULL
    """
    exact = {}
    for line, a, b, tp, run in con.sql(sql).fetchall():
        exact.setdefault((line, a, b, tp), []).append(run)
    rows = stops.segment_run_time_quantiles(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[(r.line_id, r.from_point, r.to_point, r.time_period)])
        assert r.runs == len(values)
        assert rank_ok(values, r.p50, 0.5)


def test_distinct_operators_within_five_percent(spark, sf001):
    con = duck_connection(sf001)
    exact = {
        (m, line): n
        for m, line, n in con.sql(
            """SELECT CAST(date_trunc('month', o.opd_date) AS DATE), t.line_id, count(DISTINCT o.employee_id)
               FROM stop_operators o JOIN trips t ON t.opd_date = o.opd_date AND t.event_no = o.event_no_trip
               WHERE o.employee_id IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    }
    rows = stops.distinct_operators_per_line_approx(spark, sf001).collect()
    assert {(r.month, r.line_id) for r in rows} == set(exact)
    for r in rows:
        n = exact[(r.month, r.line_id)]
        assert math.floor(n * 0.95 + 0.5) <= r.operators <= math.floor(n * 1.05 + 0.5)


def test_vehicle_trip_sample_is_real_and_capped(spark, sf001):
    con = duck_connection(sf001)
    trips = {r[0]: r for r in con.sql(
        "SELECT event_no, opd_date, line_id, block_name, nom_dep_time, trip_role, vehicle_id FROM trips").fetchall()}
    for vehicle, n in [(v, c) for v, c in con.sql("SELECT vehicle_id, count(*) FROM trips GROUP BY 1").fetchall()][:3]:
        rows = stops.vehicle_trip_sample(spark, sf001, vehicle_id=vehicle, n=5).collect()
        assert len(rows) == min(n, 5) and len({r.event_no for r in rows}) == len(rows)
        for r in rows:
            assert tuple(r) == trips[r.event_no][:6] and trips[r.event_no][6] == vehicle
    busiest = stops.vehicle_trip_sample(spark, sf001).collect()
    top = con.sql("SELECT count(*) FROM trips GROUP BY vehicle_id ORDER BY 1 DESC LIMIT 1").fetchall()[0][0]
    assert len(busiest) == min(top, 1000)
