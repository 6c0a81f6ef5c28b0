"""Snapping and gap filling on a made-up straight street of 1 m-ish edges.

All geometry and pings here are made up for the test.
"""

import datetime as dt
import math
import random

import pytest

from buslag.functions import geo
from buslag.operators import matching

CONV = geo.degree_conversion()
LAT0 = 38.9
LON0 = -77.04
STEP = 0.001  # edge length in degrees of longitude


def edges_df(spark, n=8, shape="s1", lat=LAT0):
    data = [(shape, e, 100 + e, f"st {e}", 90.0, 90.0, 0.0, 30, "primary", 0.1,
             [(LON0 + e * STEP, lat), (LON0 + (e + 1) * STEP, lat)], 0, 1) for e in range(n)]
    return spark.createDataFrame(data, "shape_id string, edge_seq_num long, way_id long, names string, "
                                       "begin_heading double, end_heading double, weighted_grade double, speed int, "
                                       "road_class string, length double, "
                                       "the_geom array<struct<lon:double,lat:double>>, start_point_num int, "
                                       "end_point_num int")


def pings_df(spark, points, trip=1, vehicle="v"):
    t0 = dt.datetime(2026, 3, 4, 17, 0)
    data = [(trip, t0, vehicle, t0 + dt.timedelta(seconds=30 * i), 0.0, lat, lon, 7)
            for i, (lon, lat) in enumerate(points)]
    return (spark.createDataFrame(data, "scheduled_trip_id long, trip_start_time timestamp_ntz, vehicle_id string, "
                                        "datetime timestamp_ntz, deviation double, lat double, lon double, "
                                        "run_id long"))


def trips_df(spark, shape="s1"):
    return spark.createDataFrame([(1, "r1", shape)], "scheduled_trip_id long, route_id string, shape_id string")


def on_edge(e, dy_m=0.0):
    return (LON0 + (e + 0.5) * STEP, LAT0 + dy_m / CONV.m2lat)


def matched(spark, points):
    rows = matching.snapped_and_filled(pings_df(spark, points), trips_df(spark), edges_df(spark)).collect()
    return sorted((r.datetime, r.edge_seq_num, r.interp) for r in rows)


def test_conversion_matches_published_factors():
    assert abs(CONV.m2lon - 86748) < 1 and abs(CONV.m2lat - 111023) < 1
    assert abs(CONV.mrad - 1.4629e-5) < 1e-9


def test_gap_between_edges_two_and_five_is_filled(spark):
    out = matched(spark, [on_edge(2), on_edge(5)])
    assert [(e, i) for _, e, i in out] == [(2, 0), (3, 1), (4, 1), (5, 0)]
    assert out[1][0] == out[0][0]


def test_no_fill_backwards_or_across_an_unmatched_ping(spark):
    assert [(e, i) for _, e, i in matched(spark, [on_edge(5), on_edge(2)])] == [(5, 0), (2, 0)]
    far = (LON0 + 3.5 * STEP, LAT0 + 0.01)
    out = matched(spark, [on_edge(2), far, on_edge(5)])
    assert [(e, i) for _, e, i in out] == [(2, 0), (None, 0), (5, 0)]


def test_radius_is_anisotropic_in_metres(spark):
    # 75 m north of an east-west edge is inside the 50-"metre" degree radius ...
    north = matching.snap_pings(pings_df(spark, [on_edge(3, dy_m=75)]), trips_df(spark), edges_df(spark)).collect()
    assert north[0].edge_seq_num == 3 and north[0].dist_meters in (75.0, 76.0)
    # ... but 75 m east of a north-south edge is not.
    ns = spark.createDataFrame(
        [("s1", 0, 1, None, None, None, None, None, None, None, [(LON0, LAT0), (LON0, LAT0 + STEP)], 0, 1)],
        edges_df(spark).schema)
    east = matching.snap_pings(pings_df(spark, [(LON0 + 75 / CONV.m2lon, LAT0 + STEP / 2)]), trips_df(spark),
                               ns).collect()
    assert east[0].edge_seq_num is None and east[0].shape_id is None


def _brute_force(points, edges, r):
    out = []
    for lon, lat in points:
        best = None
        for e, line in edges:
            planar = min(_seg(lon, lat, a, b, 1.0, 1.0) for a, b in zip(line, line[1:]))
            kx, ky = _k(lat)
            metric = min(_seg(lon, lat, a, b, kx, ky) for a, b in zip(line, line[1:]))
            if planar <= r:
                cand = (math.ceil(round(metric, 6)), e)
                best = cand if best is None or cand < best else best
        out.append(best)
    return out


def _k(lat):
    phi = math.radians(lat)
    w = 1 - geo.WGS84_E2 * math.sin(phi) ** 2
    return (geo.WGS84_A / math.sqrt(w) * math.cos(phi) * math.pi / 180,
            geo.WGS84_A * (1 - geo.WGS84_E2) / w ** 1.5 * math.pi / 180)


def _seg(px, py, a, b, kx, ky):
    ax, ay, bx, by = (a[0] - px) * kx, (a[1] - py) * ky, (b[0] - px) * kx, (b[1] - py) * ky
    dx, dy = bx - ax, by - ay
    L = dx * dx + dy * dy
    t = 0.0 if L == 0 else max(0.0, min(1.0, (-ax * dx - ay * dy) / L))
    return math.hypot(ax + t * dx, ay + t * dy)


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(7)
    lines = []
    for e in range(12):
        x0, y0 = LON0 + rnd.uniform(0, 0.01), LAT0 + rnd.uniform(0, 0.01)
        pts = [(x0, y0)]
        for _ in range(rnd.randint(0, 3)):
            pts.append((pts[-1][0] + rnd.uniform(-0.002, 0.002), pts[-1][1] + rnd.uniform(-0.002, 0.002)))
        lines.append((e, pts))
    schema = edges_df(spark).schema
    edges = spark.createDataFrame([("s1", e, 1, None, None, None, None, None, None, None, pts, None, None)
                                   for e, pts in lines], schema)
    points = [(LON0 + rnd.uniform(-0.001, 0.011), LAT0 + rnd.uniform(-0.001, 0.011)) for _ in range(300)]
    got = matching.snap_pings(pings_df(spark, points), trips_df(spark), edges).orderBy("datetime").collect()
    want = _brute_force(points, [(e, pts if len(pts) > 1 else pts * 2) for e, pts in lines], 50 * CONV.mrad)
    assert [None if r.edge_seq_num is None else (int(r.dist_meters), r.edge_seq_num) for r in got] == want


def test_unknown_trips_are_excluded_and_partitioning_does_not_matter(spark):
    p = pings_df(spark, [on_edge(1), on_edge(4)]).unionByName(
        pings_df(spark, [on_edge(2)], trip=99, vehicle="w"))
    a = matching.match_runs(p, trips_df(spark), edges_df(spark),
                            spark.createDataFrame([("s1", 1.0)], "shape_id string, length_km double"))
    b = matching.match_runs(p.repartition(7), trips_df(spark), edges_df(spark),
                            spark.createDataFrame([("s1", 1.0)], "shape_id string, length_km double"))
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert {r.scheduled_trip_id for r in a.collect()} == {1}
    pct = [r.trip_dist_pct for r in a.orderBy("datetime", "edge_seq_num").collect()]
    assert pct[-1] == pytest.approx(0.4)


def test_candidates_stay_where_the_join_left_them(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = matching.nearest_edges(pings_df(spark, [on_edge(2)]), trips_df(spark), edges_df(spark))
        plan = near._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Pings meet their trip, then the segments of their cell; each join shuffles both of its sides once.
    assert plan.count("Exchange hashpartitioning") == 4


def test_no_task_gathers_the_candidates_of_its_pings(spark):
    near = matching.nearest_edges(pings_df(spark, [on_edge(2)]), trips_df(spark), edges_df(spark))
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    # The nearest edge is chosen within each joined row; only the network below the join is aggregated.
    assert "LeftOuter" in plan and "Aggregate" not in plan.split("LeftOuter")[0]
