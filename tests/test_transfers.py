"""Missed connections and reach against plain versions that try every call."""

import math
import os
from collections import Counter, defaultdict

import pytest

from buslag.operators import transfers
from buslag.plans import transit


def walks(stops, radius):
    """Seconds on foot between different stops of one system, by a plain comparison of all pairs."""
    at = [(s.transit_system, s.stop_id, float(s.stop_lon), float(s.stop_lat)) for s in stops if None not in (s.stop_lon, s.stop_lat)]
    found = {}
    for system, a, ax, ay in at:
        kx, ky = 111_412.84 * math.cos(math.radians(ay)) - 93.5 * math.cos(3 * math.radians(ay)), 111_132.95 - 559.85 * math.cos(2 * math.radians(ay))
        for other, b, bx, by in at:
            metres = math.hypot((bx - ax) * kx, (by - ay) * ky)
            if a != b and system == other and metres <= radius:
                found[system, a, b] = metres
    return found


def plain_connections(planned, came, lines, near):
    counts, at_stop = defaultdict(Counter), defaultdict(list)
    for b in planned:
        at_stop[b.transit_system, b.stop_id].append(b)
    ways = defaultdict(list)
    for (system, a, b), walk in near.items():
        ways[system, a].append((b, walk))
    for a in planned:
        route, direction = lines[a.scheduled_trip_id]
        first = {}
        for b, walk in ((b, walk) for stop, walk in [(a.stop_id, 0.0), *ways[a.transit_system, a.stop_id]] for b in at_stop[a.transit_system, stop]):
            if lines[b.scheduled_trip_id][0] == route or not walk <= b["at"] - a["at"] <= 1800:
                continue
            key, call = (*lines[b.scheduled_trip_id], b.stop_id), (b["at"], b.scheduled_trip_id, b.stop_sequence)
            first[key] = min(first.get(key, (call, walk)), (call, walk))
        for key, ((_, trip, sequence), walk) in first.items():
            row = counts[a.transit_system, route, direction, a.stop_id, *key]
            times = came.get((a.scheduled_trip_id, a.stop_sequence)), came.get((trip, sequence))
            row["planned"] += 1
            row["known"] += None not in times
            row["missed"] += None not in times and times[1] - times[0] < walk
    return {key: (row["planned"], row["known"], row["missed"]) for key, row in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_connections_equal_a_plain_version(spark, data_root, folder):
    d = transit.TransitData(spark, os.path.join(data_root, folder))
    planned, actual = transfers.materialize(d.due_calls), transfers.materialize(d.actual_calls)
    came = {}
    for r in actual.collect():
        key = r.scheduled_trip_id, r.stop_sequence
        came[key] = min(r["at"], came.get(key, math.inf))
    lines = {r.scheduled_trip_id: (r.route_id, r.direction_id) for r in d.reduced_trips.collect()}
    want = plain_connections(planned.collect(), came, lines, walks(d.stops.collect(), 100))
    got = transfers.missed_connections(planned, actual, d.reduced_trips, d.stops).collect()
    assert len(got) == len(want) > 20
    assert {tuple(r)[:7]: tuple(r)[7:] for r in got} == want


def plain_reach(calls, origin, near, start, end):
    """Stops reached from one origin, by trying every boarding until nothing changes."""
    rode, ready = {}, {origin: start}
    changed = True
    while changed:
        changed = False
        for run in calls:
            for sequence, stop, at in run:
                if at < ready.get(stop, math.inf):
                    continue
                for later, goal, arrival in run:
                    if later > sequence and at <= arrival <= end and arrival < rode.get(goal, math.inf):
                        rode[goal], changed = arrival, True
                        for place, walk in [(goal, 0.0), *near[goal]]:
                            if arrival + walk <= end:
                                ready[place] = min(arrival + walk, ready.get(place, math.inf))
    return len(ready.keys() - {origin})


def test_reach_equals_a_plain_version(spark, data_root):
    d = transit.TransitData(spark, os.path.join(data_root, "odd"))
    planned, actual = transfers.materialize(d.due_calls), transfers.materialize(d.actual_calls)
    near = defaultdict(lambda: defaultdict(list))
    for (system, a, b), walk in walks(d.stops.collect(), 300).items():
        near[system][a].append((b, walk))
    start, end = transfers.REACH_SLICE
    by_run = [defaultdict(lambda: defaultdict(list)) for _ in range(2)]
    for runs, calls in zip(by_run, (planned, actual)):
        for r in calls.where(f"at BETWEEN {start} AND {end}").collect():
            run = r.scheduled_trip_id if calls is planned else (r.scheduled_trip_id, r.trip_start_time, r.vehicle_id)
            runs[r.transit_system][run].append((r.stop_sequence, r.stop_id, r["at"]))
    got = {(r.transit_system, r.stop_id): r for r in transfers.reach_loss(planned, actual, d.stops).collect()}
    assert got.keys() == {(r.transit_system, r.stop_id) for r in planned.collect()} and len(got) > 50
    for system, stop in sorted(got)[::10]:
        r = got[system, stop]
        want = tuple(plain_reach(runs[system].values(), stop, near[system], start, end) for runs in by_run)
        assert (r.n_planned, r.n_actual, r.n_lost) == (*want, want[0] - want[1])


def test_riders_walk_once_after_a_ride(spark):
    # Made-up stops a, b, c, d, 200 m apart in a row, and one bus from x to a and on foot no farther than b.
    stops = spark.createDataFrame([("m", s, 200 * k / 111_320, 0.0) for k, s in enumerate("abcd")] + [("m", "x", 1.0, 0.0), ("m", "y", None, None)],
                                  "transit_system string, stop_id string, stop_lon double, stop_lat double")
    schema = "transit_system string, scheduled_trip_id long, stop_sequence int, stop_id string, at double"
    planned = spark.createDataFrame([("m", 1, 1, "x", 28800.0), ("m", 1, 2, "a", 29000.0), ("m", 2, 1, "b", 29199.0), ("m", 2, 2, "y", 29300.0),
                                     ("m", 3, 1, "b", 29201.0), ("m", 3, 2, "d", 30600.0), ("m", 4, 1, "x", 28799.0), ("m", 4, 2, "c", 28900.0)], schema)
    actual = spark.createDataFrame([], schema + ", trip_start_time timestamp_ntz, vehicle_id string")
    got = {r.stop_id: (r.n_planned, r.n_actual) for r in transfers.reach_loss(planned, actual, stops).collect()}
    # From x: a by bus, b on foot, d by the later bus; c lies 200 m from d, but the time is up.  From b: y and d.
    assert got == {"x": (3, 0), "a": (0, 0), "b": (2, 0), "y": (0, 0), "d": (0, 0), "c": (0, 0)}


def test_passes_keep_numbers_only_and_follow_the_clock(spark, monkeypatch):
    # A made-up bus whose clock goes back after its first stop, so that only riders from a get to b.
    schema = "transit_system string, scheduled_trip_id long, stop_sequence int, stop_id string, at double"
    planned = spark.createDataFrame([("m", 1, 1, "x", 28900.0), ("m", 1, 2, "a", 28850.0), ("m", 1, 3, "b", 28870.0)], schema)
    actual = spark.createDataFrame([], schema + ", trip_start_time timestamp_ntz, vehicle_id string")
    stops = spark.createDataFrame([("m", "x", None, None)], "transit_system string, stop_id string, stop_lon double, stop_lat double")
    stored, materialize = [], transfers.materialize
    monkeypatch.setattr(transfers, "materialize", lambda df: stored.append(dict(df.dtypes)) or materialize(df))
    got = {r.stop_id: r.n_planned for r in transfers.reach_loss(planned, actual, stops).collect()}
    assert got == {"x": 0, "a": 1, "b": 0}
    passes = [types for types in stored if "on_foot" in types]
    assert len(passes) > 1 and all(set(types.values()) <= {"bigint", "double", "boolean"} for types in passes)
