"""Shapes, chunks, polyline decoding and payload parsing on made-up rows."""

import datetime
import random

from buslag.operators import shapes
from buslag.sources import payloads, traces


def line_df(spark, n):
    return spark.createDataFrame([("a", [(float(i), 0.0) for i in range(n)])],
                                 "shape_id string, the_geom array<struct<lon:double,lat:double>>")


def test_chunks_of_ninety_overlap_by_one_point(spark):
    out = shapes.shape_chunks(line_df(spark, 200)).orderBy("chunk_num").collect()
    assert [r.n_points for r in out] == [90, 91, 21]
    assert out[1].the_geom[0].lon == 89.0 and out[2].the_geom[0].lon == 179.0
    assert [r.n_points for r in shapes.shape_chunks(line_df(spark, 90)).collect()] == [90]


def _dp(points, tol):
    """Plain recursive Douglas-Peucker used as the reference."""
    import math

    def dist(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        L = dx * dx + dy * dy
        t = 0.0 if L == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / L))
        return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)

    if len(points) <= 2:
        return list(points)
    ds = [dist(p, points[0], points[-1]) for p in points[1:-1]]
    i = max(range(len(ds)), key=lambda k: (ds[k], -k))
    if ds[i] > tol:
        left = _dp(points[:i + 2], tol)
        return left[:-1] + _dp(points[i + 1:], tol)
    return [points[0], points[-1]]


def test_douglas_peucker_matches_reference(spark):
    rnd = random.Random(3)
    data = []
    for s in range(20):
        pts = [(rnd.uniform(0, 1e-3), rnd.uniform(0, 1e-3)) for _ in range(rnd.randint(1, 40))]
        data.append((str(s), pts))
    df = spark.createDataFrame(data, "shape_id string, the_geom array<struct<lon:double,lat:double>>")
    tol = 15 * shapes.CONVERSION.mrad
    got = {r.shape_id: [(p.lon, p.lat) for p in r.the_geom_simple] for r in shapes.shape_simplify(df).collect()}
    for s, pts in data:
        assert got[s] == _dp(pts, tol)


def _encode(values):
    out = []
    for v in values:
        v = ~(v << 1) if v < 0 else v << 1
        while v >= 0x20:
            out.append(chr((0x20 | (v & 0x1F)) + 63))
            v >>= 5
        out.append(chr(v + 63))
    return "".join(out)


def test_polyline_round_trip(spark):
    rnd = random.Random(11)
    pts = [(round(-77.0 + rnd.uniform(-0.1, 0.1), 6), round(38.9 + rnd.uniform(-0.1, 0.1), 6)) for _ in range(50)]
    deltas, prev = [], (0, 0)
    for lon, lat in pts:
        ilat, ilon = round(lat * 1e6), round(lon * 1e6)
        deltas += [ilat - prev[0], ilon - prev[1]]
        prev = (ilat, ilon)
    body = '{"shape": "%s", "edges": []}' % _encode(deltas).replace("\\", "\\\\")
    when = datetime.datetime(2026, 3, 1)
    df = spark.createDataFrame([("x", when, body)], "shape_id string, requested_at timestamp_ntz, body string")
    got = traces.trace_shape_decode(df).orderBy("shape_seq_num").collect()
    assert [(r.lon, r.lat) for r in got] == pts


def test_payload_parse_and_rejects(spark):
    # Made-up poll bodies: one good with mixed key case, a repeat, an error, a cut-off body, an empty list.
    good = ('{"BusPositions": [{"DateTime": "2026-03-04T17:00:01", "Deviation": 2.5, "DirectionNum": 1, '
            '"directiontext": "EAST", "Lat": 38.9, "Lon": -77.0, "RouteID": "80", "TripID": "123", '
            '"TripStartTime": "2026-03-04T16:50:00", "TripEndTime": "", "TripHeadsign": " A ", "VehicleID": "9"}]}')
    rows = [(1, None, 200, good), (1, None, 200, good), (2, None, 429, '{"error": "rate"}'),
            (3, None, 200, good[:40]), (4, None, 200, '{"BusPositions": []}'), (5, None, 200, '{"x": 1}'),
            (6, None, 500, "")]
    df = spark.createDataFrame(rows, "poll_id long, polled_at timestamp_ntz, status int, body string")
    parsed = payloads.positions_parse(df).collect()
    assert len(parsed) == 1
    r = parsed[0]
    assert (r.scheduled_trip_id, r.direction_text, r.trip_headsign, r.trip_end_time) == (123, "EAST", " A ", None)
    rej = {x.poll_id: x.reason for x in payloads.payload_rejects(df).collect()}
    assert rej == {2: "status", 3: "unparsable", 5: "no_positions", 6: "status"}
