"""Slices of rows, rush-hour rankings, matcher requests and route steps as files; all rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from buslag.operators import delay, shapes
from buslag.sources import steps


def test_key_slices(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", None), (3, "b", 5), (4, None, 5)], "k int, route string, way int")
    got = lambda *a, **b: sorted(r.k for r in delay.key_slice(df, *a, **b).collect())
    assert got(route="a") == [1, 2] and got(route=("a", "b")) == [1, 2, 3] and got(("way",), route="a") == [1] and got(("route",)) == [1, 2, 3]


def test_each_rush_period_is_ranked_on_its_own(spark):
    # Two runs cross span 0-1 then 1-2 of way 7 in the morning, gaining 2 and 3 minutes, and two at noon, which counts for neither.
    rows = []
    for hour, gains in ((7, (2, 3)), (12, (9, 9)), (16, (1, -3))):
        for bus, gain in enumerate(gains):
            start = dt.datetime(2026, 3, 4, hour)
            rows += [(hour, start, str(bus), start + dt.timedelta(minutes=k), float(k * gain), 7, k, k + 1, k) for k in (0, 1)]
    matched = spark.createDataFrame(rows, "scheduled_trip_id long, trip_start_time timestamp_ntz, vehicle_id string, datetime timestamp_ntz, deviation double, "
                                          "way_id long, start_point_num int, end_point_num int, edge_seq_num long").withColumn("shape_id", F.lit("s"))
    roads = spark.createDataFrame([(7, [[(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)]])], "way_id long, the_geom array<array<struct<lon:double,lat:double>>>")
    got = [(r.period, r.start_point_num, r.end_point_num, r.avg_deviation_change, r.n_runs, [p.lon for p in r.the_geom])
           for r in delay.peak_way_hotspots(matched, roads).collect()]
    assert got == [("am", 0, 1, 2.5, 2, [0.0, 1.0])]


def test_matcher_requests_spell_every_point(spark):
    lines = spark.createDataFrame([("s", [(-77.1, 38.9), (-77.1234567, 38.0), (1.0, 2.5)])], "shape_id string, the_geom array<struct<lon:double,lat:double>>")
    first, second = sorted(shapes.matcher_requests(shapes.shape_chunks(lines, size=2)).collect(), key=lambda r: r.chunk_num)
    assert (first.coords, second.coords) == ("-77.100000,38.900000;-77.123457,38.000000", "-77.123457,38.000000;1.000000,2.500000")
    assert json.loads(second.points_json) == [{"lon": -77.123457, "lat": 38.0}, {"lon": 1.0, "lat": 2.5}]


def test_route_steps_are_written_with_a_header(spark, tmp_path):
    features = spark.createDataFrame([("s", 0, '{"type":"Feature","name":"a, \\"b\\""}')], "shape_id string, chunk_num int, feature string")
    steps.write_steps_csv(features, str(tmp_path / "steps"))
    read = spark.read.option("header", True).csv(str(tmp_path / "steps")).collect()
    assert [(r.shape_id, json.loads(r.feature)["name"]) for r in read] == [("s", 'a, "b"')]
