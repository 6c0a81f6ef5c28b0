"""Stop arrivals, leg times and span speeds against plain versions; all made-up rows say so."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from buslag.operators import arrivals
from buslag.plans.transit import TransitData

M_LAT = 111_000.0


def nearest(line, lon, lat):
    """Metres from the point to the line, and from the line's start to its nearest point."""
    kx = 111_320.0 * math.cos(math.radians(lat))
    best, start = (math.inf, None), 0.0
    for (ax, ay), (bx, by) in zip(line, line[1:]):
        dx, dy, ex, ey = (bx - ax) * kx, (by - ay) * M_LAT, (lon - ax) * kx, (lat - ay) * M_LAT
        length = math.hypot(dx, dy)
        t = min(1.0, max(0.0, (ex * dx + ey * dy) / length ** 2)) if length else 0.0
        best = min(best, (math.hypot(ex - t * dx, ey - t * dy), start + t * length))
        start += length
    return best


def first_reach(track, goal):
    """When a run first gets to ``goal`` metres, moving evenly between pings."""
    if not track or track[0][1] > goal + 0.001:
        return None
    for (t0, p0), (t1, p1) in zip([track[0], *track], track):
        if p1 >= goal:
            return t1 if p1 == p0 else t0 + (t1 - t0) * ((goal - p0) / (p1 - p0))
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stop_arrivals_equal_a_plain_version(spark, data_root, folder):
    d = TransitData(spark, os.path.join(data_root, folder))
    trips = {r.scheduled_trip_id: r for r in d.reduced_trips.collect()}
    points = defaultdict(dict)
    for r in d.shapes.collect():
        points[r.shape_id][r.shape_pt_sequence] = (float(r.shape_pt_lon), float(r.shape_pt_lat))
    lines = {s: [p[k] for k in sorted(p)] for s, p in points.items()}
    stops = {r.stop_id: (float(r.stop_lon), float(r.stop_lat)) for r in d.stops.collect() if None not in (r.stop_lon, r.stop_lat)}
    calls = defaultdict(set)
    for r in d.stop_times.collect():
        calls[r.transit_system, r.trip_id].add((int(r.stop_sequence), r.stop_id, r.arrival_time_seconds))
    runs = defaultdict(list)
    for r in d.all_pings.collect():
        if r.scheduled_trip_id in trips:
            runs[r.scheduled_trip_id, r.trip_start_time, r.vehicle_id].append((r.datetime, r.lon, r.lat))
    want = {}
    for run, pings in runs.items():
        trip = trips[run[0]]
        line = lines.get(trip.shape_id)
        track = [(t, at[1]) for t, lon, lat in sorted(pings) if line and (at := nearest(line, lon, lat))[0] <= 50]
        for sequence, stop, due in calls[trip.transit_system, trip.trip_id]:
            midnight = dt.datetime.combine(run[1].date(), dt.time())
            due_at = None if due is None else midnight + dt.timedelta(seconds=due)
            want[(*run, sequence)] = (due_at, first_reach(track, nearest(line, *stops[stop])[1]) if line and stop in stops else None)
    got = {(r.scheduled_trip_id, r.trip_start_time, r.vehicle_id, r.stop_sequence): r for r in d.stop_arrivals.collect()}
    assert got.keys() == want.keys() and len(want) > 100
    close = 0
    for key, (due_at, arrived) in want.items():
        r = got[key]
        assert r.due_at == due_at
        close += (r.arrived_at is None and arrived is None) or (None not in (r.arrived_at, arrived) and abs((r.arrived_at - arrived).total_seconds()) <= 5)
        assert r.late_s == (None if None in (r.arrived_at, due_at) else (r.arrived_at - due_at).total_seconds())
    assert close >= 0.99 * len(want)


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 4, 8) + dt.timedelta(seconds=seconds)


STEP_PINGS = "scheduled_trip_id long, trip_start_time timestamp_ntz, vehicle_id string, datetime timestamp_ntz, position_m double"


def test_reaching_points_of_a_line(spark):
    # A made-up run that starts at 10 m, falls back twice and has two pings off the line.
    track = [(0, 10.0), (10, 30.0), (20, 20.0), (30, None), (40, 60.0), (50, 55.0), (60, 60.0), (70, None)]
    run = (1, at(0), "a")
    pings = [(*run, at(t), p) for t, p in track] + [(1, at(0), "off", at(5), None)]
    steps = arrivals.run_steps(spark.createDataFrame(pings, STEP_PINGS))
    goals = [5.0, 10.0, 20.0, 30.0, 40.0, 60.0, 61.0, None]
    points = [(*key, k, g) for key in (run, (1, at(0), "off")) for k, g in enumerate(goals)]
    got = arrivals.reached_at(steps, spark.createDataFrame(points, "scheduled_trip_id long, trip_start_time timestamp_ntz, vehicle_id string, k int, position_m double"))
    found = {(r.vehicle_id, r.k): r.reached_at for r in got.collect()}
    assert [found["a", k] for k in range(8)] == [None, at(0), at(5), at(10), at(30), at(40), None, None]
    assert [found["off", k] for k in range(8)] == [None] * 8


def test_leg_times_skip_unknown_calls(spark):
    # Three made-up calls each; the second run misses its middle call, so it has no leg.
    rows = [("m", 1, at(0), "a", s, f"s{s}", at(60 * s), at(70 * s), 10.0 * s) for s in (5, 10, 20)]
    rows += [("m", 1, at(0), "b", s, f"s{s}", at(60 * s), None if s == 10 else at(1), 0.0) for s in (5, 10, 20)]
    schema = ("transit_system string, scheduled_trip_id long, trip_start_time timestamp_ntz, vehicle_id string, stop_sequence int, stop_id string, "
              "due_at timestamp_ntz, arrived_at timestamp_ntz, late_s double")
    trips = spark.createDataFrame([(1, "m", "r", None)], "scheduled_trip_id long, transit_system string, route_id string, direction_id int")
    got = {tuple(r) for r in arrivals.running_times(spark.createDataFrame(rows, schema), trips).collect()}
    assert got == {("m", "r", None, "s5", "s10", 8, 1, 300.0, 350.0, 50.0), ("m", "r", None, "s10", "s20", 8, 1, 600.0, 700.0, 100.0)}


def test_speeds_on_inner_edges(spark):
    # Made-up road path of four edges of about 111 m due north; the bus drives 10 m a second.
    edges = [("s", k, 7, k, k + 1 if k != 2 else None, 0.111, [(0.0, k / 1000), (0.0, (k + 1) / 1000)]) for k in range(5)]
    edges = spark.createDataFrame(edges, "shape_id string, edge_seq_num long, way_id long, start_point_num int, end_point_num int, length double, "
                                         "the_geom array<struct<lon:double,lat:double>>")
    vertices = arrivals.road_paths(edges)
    trips = spark.createDataFrame([(1, "s")], "scheduled_trip_id long, shape_id string")
    pings = [(1, at(0), "a", at(t), 0.0001, 10 * t / 110_574) for t in range(0, 56, 11)]
    pings = spark.createDataFrame(pings, "scheduled_trip_id long, trip_start_time timestamp_ntz, vehicle_id string, datetime timestamp_ntz, lon double, lat double")
    steps = arrivals.run_steps(arrivals.ping_positions(pings, trips, arrivals.line_segments(vertices, "place")))
    got = arrivals.span_speeds(arrivals.edge_crossings(steps, trips, edges, vertices)).collect()
    assert sorted((r.start_point_num, r.hour, r.n_crossings) for r in got) == [(1, 8, 1), (3, 8, 1)]
    assert all(abs(r.speed_kmh - 36) < 0.5 for r in got)
