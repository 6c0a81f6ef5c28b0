"""Hand-made cases for the delay operators.  All rows here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from buslag.operators import delay

MATCHED = T.StructType([
    T.StructField("scheduled_trip_id", T.LongType()), T.StructField("trip_start_time", T.TimestampNTZType()),
    T.StructField("vehicle_id", T.StringType()), T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("deviation", T.DoubleType()), T.StructField("way_id", T.LongType()),
    T.StructField("start_point_num", T.IntegerType()), T.StructField("end_point_num", T.IntegerType()),
    T.StructField("shape_id", T.StringType()), T.StructField("edge_seq_num", T.LongType()),
])
T0 = dt.datetime(2026, 3, 4, 17, 30)


def rows(spark, specs):
    """specs: (trip, vehicle, minute, deviation, way, start, end, edge)."""
    data = [(trip, T0, veh, T0 + dt.timedelta(minutes=m), dev, way, s, e, "s1", edge)
            for trip, veh, m, dev, way, s, e, edge in specs]
    return spark.createDataFrame(data, MATCHED)


def changes_by_span(df):
    return {(r.scheduled_trip_id, r.start_point_num): r.deviation_change for r in df.collect()}


def test_worked_examples(spark):
    m = rows(spark, [
        (1, "a", 0, -5.0, 10, 0, 1, 0), (1, "a", 1, -10.0, 10, 0, 1, 0),
        (2, "a", 0, -5.0, 10, 0, 1, 0), (2, "a", 1, -3.0, 10, 0, 1, 0),
        (3, "a", 0, -5.0, 10, 0, 1, 0), (3, "a", 1, 2.0, 10, 0, 1, 0),
    ])
    got = changes_by_span(delay.way_deviation_change(m))
    assert got == {(1, 0): -5.0, (2, 0): 2.0, (3, 0): 7.0}


def test_one_ping_span_borrows_next_span_on_the_same_way(spark):
    m = rows(spark, [(1, "a", 0, 1.0, 10, 0, 1, 0), (1, "a", 1, 4.0, 10, 1, 2, 1), (1, "a", 2, 6.0, 10, 1, 2, 1)])
    got = changes_by_span(delay.way_deviation_change(m))
    assert got == {(1, 0): 3.0, (1, 1): 2.0}


def test_last_span_of_a_way_without_a_second_row_has_no_change(spark):
    m = rows(spark, [(1, "a", 0, 1.0, 10, 0, 1, 0), (1, "a", 1, 4.0, 11, 0, 1, 1)])
    out = delay.way_deviation_change(m).collect()
    assert sorted((r.way_id, r.deviation_change) for r in out) == [(10, None), (11, None)]


def test_slice_bounds_are_inclusive(spark):
    m = rows(spark, [(1, "a", -30, 1.0, 10, 0, 1, 0), (1, "a", 0, 2.0, 10, 0, 1, 0), (1, "a", 90, 9.0, 10, 0, 1, 0)])
    got = delay.way_deviation_change(m, "2026-03-04 17:30:00", "2026-03-04 19:00:00").collect()
    assert [(r.start_deviation, r.end_deviation) for r in got] == [(2.0, 9.0)]


def test_edge_change_is_null_for_one_row_and_daily_change_is_zero(spark):
    m = rows(spark, [(1, "a", 0, 3.0, 10, 0, 1, 0)])
    e = delay.edge_deviation_change(m).collect()
    assert e[0].deviation_change is None and e[0].end_deviation is None
    edges = spark.createDataFrame([("s1", 0, [(0.0, 0.0), (1.0, 0.0)])],
                                  "shape_id string, edge_seq_num long, the_geom array<struct<lon:double,lat:double>>")
    d = delay.way_deviation_daily(m, edges).collect()
    assert d[0].deviation_change == 0.0 and len(d[0].way_geom) == 1


def test_reverse_span_is_kept_in_travel_order(spark):
    m = rows(spark, [(1, "a", 0, 0.0, 10, 4, 2, 0), (1, "a", 1, 2.0, 10, 4, 2, 0),
                     (2, "a", 0, 0.0, 10, 4, 2, 0), (2, "a", 1, 1.0, 10, 4, 2, 0)])
    roads = spark.createDataFrame(
        [(10, "x", "primary", 1, [[(float(i), 0.0) for i in range(6)]])],
        "way_id long, name string, type string, z_order int, the_geom array<array<struct<lon:double,lat:double>>>")
    out = delay.way_hotspots(delay.way_deviation_change(m), roads).collect()
    assert len(out) == 1
    assert out[0].avg_deviation_change == 1.5 and out[0].n_runs == 2
    assert [p.lon for p in out[0].the_geom] == [4.0, 3.0, 2.0]


def test_mean_rounds_halves_away_from_zero(spark):
    m = rows(spark, [(t, "a", i, d, 10, 0, 1, 0) for t, (i, d) in
                     [(1, (0, 0.0)), (1, (1, 0.125)), (2, (0, 0.0)), (2, (1, 0.125))]])
    g = delay.span_gains(delay.way_deviation_change(m)).collect()
    assert g[0].avg_deviation_change == 0.13


def test_headways_order_runs_per_span_across_days(spark):
    data = [(1, "a", 0), (2, "b", 3), (3, "c", 60 * 24)]
    m = rows(spark, [(t, v, mins, 0.0, 10, 0, 1, 0) for t, v, mins in data]).withColumn("route_id", F.lit("r"))
    h = {r.scheduled_trip_id: r.headway_s for r in delay.headways(m).collect()}
    assert h == {1: None, 2: 180.0, 3: (60 * 24 - 3) * 60.0}
    b = delay.bus_bunching(delay.headways(m)).collect()[0]
    assert (b.n_entries, b.n_bunched, b.min_headway_s) == (3, 0, 180.0)
