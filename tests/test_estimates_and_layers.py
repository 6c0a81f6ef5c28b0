"""Queries without reference SQL: estimates against exact answers, GeoJSON parsed back."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from buslag.plans import transit


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_span_quantiles_within_rank_tolerance(spark, sf):
    est = {(r.way_id, r.start_point_num, r.end_point_num): r for r in transit.span_delay_quantiles(spark, sf).collect()}
    changes = transit.TransitData(spark, sf).way_changes(None, None).where(
        "deviation_change IS NOT NULL AND start_point_num IS NOT NULL AND end_point_num IS NOT NULL").collect()
    by_span = {}
    for c in changes:
        by_span.setdefault((c.way_id, c.start_point_num, c.end_point_num), []).append(c.deviation_change)
    assert set(by_span) == set(est)
    for key, values in by_span.items():
        values.sort()
        n = len(values)
        assert est[key].n == n
        for q, got in ((0.5, est[key].p50_est), (0.9, est[key].p90_est)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_route_vehicle_estimates_within_tolerance(spark, sf):
    est = {(r.route_short_name, r.hour): r for r in transit.route_vehicles_approx(spark, sf).collect()}
    exact = (transit.TransitData(spark, sf).vehicle_reports.where("route_short_name IS NOT NULL")
             .groupBy("route_short_name", F.date_trunc("hour", "polled_at").cast("timestamp_ntz").alias("hour"))
             .agg(F.count_distinct("vehicle_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.route_short_name, r.hour)]
        assert e.n_rows == r.rows
        assert abs(e.n_vehicles_est - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_hotspot_features_parse_back(spark, sf):
    hot = {(r.way_id, r.start_point_num, r.end_point_num): r for r in transit.way_hotspots(spark, sf).collect()}
    feats = transit.hotspot_geojson(spark, sf).collect()
    assert len(feats) == len(hot)
    for f in feats:
        doc = json.loads(f.feature)
        h = hot[(f.way_id, f.start_point_num, f.end_point_num)]
        assert doc["type"] == "Feature" and doc["geometry"]["type"] == "LineString"
        assert doc["geometry"]["coordinates"] == [[p.lon, p.lat] for p in h.the_geom]
        assert doc["properties"] == {"way_id": h.way_id, "start_point_num": h.start_point_num,
                                     "end_point_num": h.end_point_num,
                                     "avg_deviation_change": h.avg_deviation_change, "n_runs": h.n_runs}


def test_bus_layer_features_keep_nulls_and_parts(spark, sf):
    roads = {r.way_id: r for r in transit.bus_layer(spark, sf).collect()}
    for f in transit.bus_layer_export(spark, sf).collect():
        doc = json.loads(f.feature)
        r = roads[f.way_id]
        assert set(doc["properties"]) == {"way_id", "name", "type", "z_order"}
        assert doc["properties"]["name"] == r.name and doc["properties"]["z_order"] == r.z_order
        assert doc["geometry"] == {"type": "MultiLineString",
                                   "coordinates": [[[p.lon, p.lat] for p in part] for part in r.the_geom]}


def test_route_layers_cover_the_route(spark, sf):
    d = transit.TransitData(spark, sf)
    rows = transit.route_layers(spark, sf).collect()
    shapes = {r.shape_id for r in d.trips.where("route_id = '80' AND shape_id IS NOT NULL").collect()}
    planned = {r.feature_id for r in rows if r.layer == "planned"}
    assert planned == shapes & {r.shape_id for r in d.shape_lines.collect()}
    trips = {r.scheduled_trip_id for r in d.trips.where("route_id = '80'").collect()}
    n_pings = d.pings.where(F.col("scheduled_trip_id").isin(list(trips))).count()
    ping_rows = [r for r in rows if r.layer == "ping"]
    assert len(ping_rows) == n_pings == len({r.feature_id for r in ping_rows})
    doc = json.loads(ping_rows[0].feature)
    assert doc["geometry"]["type"] == "Point" and doc["properties"] == {"feature_id": ping_rows[0].feature_id}


def test_trajectories_are_time_ordered_on_the_named_street(spark, sf):
    d = transit.TransitData(spark, sf)
    ways = {r.way_id for r in d.roads.collect() if r.name and r.name.strip().lower() == "juniper st nw"}
    out = transit.road_trajectories(spark, sf).collect()
    assert out and all(r.way_id in ways for r in out)
    for r in out:
        times = [p.datetime for p in r.points]
        assert times == sorted(times)
