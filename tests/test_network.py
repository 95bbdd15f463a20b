"""Graph jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from busyard.operators import network
from busyard.schemas import STOP_VISITS


def consecutive_pairs(rows):
    """Consecutive (a, b) stop rows per (day, trip) from distinct stop rows, brute force."""
    by_trip = defaultdict(dict)
    for r in rows:
        by_trip[(r["opd_date"], r["event_trip"])][r["event_no"]] = r
    for stops in by_trip.values():
        ordered = [stops[k] for k in sorted(stops)]
        yield from zip(ordered, ordered[1:])


def brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r["point_id"], r["point_id"])
    for a, b in consecutive_pairs(rows):
        ra, rb = find(a["point_id"]), find(b["point_id"])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def brute_travel(rows, origin):
    adj = defaultdict(dict)
    for a, b in consecutive_pairs(rows):
        if a["nom_arr_time"] is None or b["nom_arr_time"] is None or a["point_id"] == b["point_id"]:
            continue
        w = b["nom_arr_time"] - a["nom_arr_time"]
        if w < 0:
            continue
        adj[a["point_id"]][b["point_id"]] = min(w, adj[a["point_id"]].get(b["point_id"], w))
    dist = {origin: 0}
    heap = [(0, origin)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj[u].items():
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


def brute_pagerank(rows, d=0.85):
    verts = sorted({r["point_id"] for r in rows})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for a, b in consecutive_pairs(rows):
        if a["point_id"] != b["point_id"]:
            w[idx[a["point_id"]], idx[b["point_id"]]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(verts, r))


@pytest.fixture(scope="module")
def stop_rows(sf001):
    table = pq.read_table(f"{sf001}/stop_visits.parquet")
    return table.to_pylist()


@pytest.fixture(scope="module")
def stops_df(spark, sf001):
    return spark.read.schema(STOP_VISITS).parquet(f"{sf001}/stop_visits.parquet")


def test_components_match_union_find(stops_df, stop_rows):
    got = {r.point_id: (r.component, r.points) for r in network.stop_network_components(stops_df).collect()}
    assert got == brute_components(stop_rows)


def test_travel_time_matches_dijkstra(stops_df, stop_rows):
    got = {r.point_id: r.travel_seconds for r in network.scheduled_travel_time(stops_df, 100000).collect()}
    assert got == brute_travel(stop_rows, 100000)


def test_pagerank_matches_power_iteration(stops_df, stop_rows):
    got = {r.point_id: r.rank for r in network.transfer_hub_rank(stops_df).collect()}
    want = brute_pagerank(stop_rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-3 * v
    assert abs(sum(got.values()) - 1.0) < 1e-9


def _visit(event_no, day, trip, point, nom):
    row = {f.name: None for f in STOP_VISITS.fields}
    row.update(event_no=event_no, opd_date=day, event_trip=trip, point_id=point, nom_arr_time=nom,
               act_arr_time=0, act_dep_time=0, act_dwelltime=0, load=0, psngr_in=0, psngr_out=0)
    return row


def test_small_graph_with_isolated_point_loop_and_dangling(spark):
    import datetime as dt

    day = dt.date(2024, 1, 8)
    # Trip 1: 1 -> 2 -> 3 -> 2 (a loop back); trip 2: 5 -> 4 (4 dangles); point 9 alone; a repeated row.
    rows = [
        _visit(11, day, 1, 1, 0), _visit(12, day, 1, 2, 60), _visit(13, day, 1, 3, 200), _visit(14, day, 1, 2, 150),
        _visit(21, day, 2, 5, 10), _visit(22, day, 2, 4, None), _visit(31, day, 3, 9, 5), _visit(31, day, 3, 9, 5),
    ]
    df = spark.createDataFrame(rows, STOP_VISITS)
    comps = {r.point_id: (r.component, r.points) for r in network.stop_network_components(df).collect()}
    assert comps == brute_components(rows)
    travel = {r.point_id: r.travel_seconds for r in network.scheduled_travel_time(df, 1).collect()}
    assert travel == brute_travel(rows, 1)
    ranks = {r.point_id: r.rank for r in network.transfer_hub_rank(df).collect()}
    for k, v in brute_pagerank(rows).items():
        assert abs(ranks[k] - v) <= 1e-3 * v
