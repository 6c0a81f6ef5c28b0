"""Table-writing jobs: reruns add nothing, split input gives the same tables."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from buslag.operators import network, positions
from buslag.plans import jobs
from buslag.plans.transit import TransitData


def test_position_ingest_is_rerun_safe_and_split_invariant(spark, data_root):
    d = TransitData(spark, os.path.join(data_root, "sf0.001"))
    reports = d.vehicle_reports
    out_a, out_b = tempfile.mkdtemp(prefix="ingest-a-"), tempfile.mkdtemp(prefix="ingest-b-")
    first = jobs.position_ingest_job(spark, reports, out_a).count()
    assert jobs.position_ingest_job(spark, reports, out_a).count() == 0
    # Later polls first, then earlier ones: the stored rows do not depend on the order.
    mid = reports.agg(F.expr("percentile(poll_id, 0.5)")).first()[0]
    jobs.position_ingest_job(spark, reports.where(F.col("poll_id") > mid), out_b)
    jobs.position_ingest_job(spark, reports.where(F.col("poll_id") <= mid), out_b)
    a = spark.read.parquet(os.path.join(out_a, "pings")).drop("service_date")
    b = spark.read.parquet(os.path.join(out_b, "pings")).drop("service_date")
    assert first == a.count() == positions.position_ingest(reports).count()
    key = ["scheduled_trip_id", "trip_start_time", "vehicle_id", "datetime", "deviation", "lat", "lon"]
    assert sorted(tuple(r) for r in a.select(*key).collect()) == sorted(tuple(r) for r in b.select(*key).collect())
    runs = spark.read.parquet(os.path.join(out_a, "runs"))
    assert runs.count() == runs.select("run_id").distinct().count()


def test_deliveries_in_any_order_store_what_one_batch_stores(spark, data_root):
    d = TransitData(spark, os.path.join(data_root, "odd"))
    reports, out = d.vehicle_reports, tempfile.mkdtemp(prefix="ingest-c-")
    for rest in (1, 0, 1):  # odd polls, even polls, odd polls once more
        changed = jobs.position_ingest_job(spark, reports.where(F.col("poll_id") % 2 == rest), out)
    assert changed.count() == 0
    values = lambda df: sorted(map(str, df.collect()))
    assert values(spark.read.parquet(os.path.join(out, "pings")).drop("service_date", "poll_id")) == values(positions.position_ingest(reports))
    assert values(spark.read.parquet(os.path.join(out, "runs")).drop("service_date")) == values(positions.assign_runs(reports))
    assert values(spark.read.parquet(os.path.join(out, "report_quarantine"))) == values(positions.report_quarantine(reports).distinct())


def test_delivered_service_job(spark, data_root):
    d, out = TransitData(spark, os.path.join(data_root, "sf0.01")), tempfile.mkdtemp(prefix="service-")
    counts = jobs.service_delivered_job(d.trip_delivery, out)
    missed = spark.read.parquet(os.path.join(out, "missed_trips"))
    assert missed.count() == counts.selectExpr("sum(n_missed)").first()[0] > 0
    assert missed.join(d.vehicle_reports, "scheduled_trip_id", "left_semi").count() == 0


def test_network_match_and_delay_jobs(spark, data_root):
    d = TransitData(spark, os.path.join(data_root, "sf0.01"))
    out = tempfile.mkdtemp(prefix="jobs-")
    edges = jobs.edge_build_job(spark, d.trace_responses, d.roads, out)
    assert edges.count() == d.edges.count()
    rows = jobs.match_job(spark, d.pings, d.reduced_trips, edges, d.shape_lengths, out).count()
    again = jobs.match_job(spark, d.pings, d.reduced_trips, edges, d.shape_lengths, out).count()
    matched = spark.read.parquet(os.path.join(out, "matched"))
    assert again == 0 and matched.count() == rows == d.matched.count()
    jobs.delay_job(spark, matched.drop("date"), d.roads, edges, out)
    assert spark.read.parquet(os.path.join(out, "way_hotspots")).count() == \
        spark.read.parquet(os.path.join(out, "way_hotspots")).select("way_id", "start_point_num",
                                                                     "end_point_num").distinct().count()
    text = spark.read.text(os.path.join(out, "hotspots_geojson")).collect()
    assert len(text) == 1 and text[0].value.startswith('{"type":"FeatureCollection"')


def test_gtfs_csv_load(spark, data_root):
    d = TransitData(spark, os.path.join(data_root, "sf0.001"))
    src = tempfile.mkdtemp(prefix="gtfs-")
    for name in ("trips", "shapes", "stops"):
        pdf = d.table(name).toPandas()
        # Columns in another order, one optional column dropped: binding is by name.
        pdf = pdf[list(reversed(pdf.columns))].drop(columns=["trip_short_name"], errors="ignore")
        pdf.to_csv(os.path.join(src, f"{name}.txt"), index=False)
    out = tempfile.mkdtemp(prefix="gtfs-out-")
    reduced = jobs.gtfs_load_job(spark, src, out)
    want = TransitData(spark, os.path.join(data_root, "sf0.001")).reduced_trips
    assert sorted(tuple(r) for r in reduced.collect()) == sorted(tuple(r) for r in want.collect())
    shapes_loaded = spark.read.parquet(os.path.join(out, "shapes"))
    assert dict(shapes_loaded.dtypes)["shape_pt_lat"] == "decimal(10,6)"


def test_shape_and_layer_exports(spark, data_root):
    d = TransitData(spark, os.path.join(data_root, "sf0.01"))
    out = tempfile.mkdtemp(prefix="exports-")
    jobs.shape_prep_job(spark, d.shapes, d.stops, out)
    lines = spark.read.parquet(os.path.join(out, "shape_stops_removed_line"))
    assert lines.count() == spark.read.parquet(os.path.join(out, "shapes_stops_removed")).select(
        "shape_id").distinct().count()
    jobs.matcher_requests_job(d.shape_lines, os.path.join(out, "requests"))
    req = spark.read.json(os.path.join(out, "requests"))
    assert req.count() == d.shape_lines.selectExpr("sum(CASE WHEN n_points <= 90 THEN 1 "
                                                   "ELSE 1 + ceil((n_points - 90) / 90) END)").first()[0]
    jobs.bus_layer_export_job(d.bus_layer, os.path.join(out, "bus_layer"))
    fc = json.loads(spark.read.text(os.path.join(out, "bus_layer")).first().value)
    ranks = [f["properties"]["way_id"] for f in fc["features"]]
    want = [r.way_id for r in network.nearest_roads(d.bus_layer).orderBy("rank").collect()]
    assert ranks == want


def test_layers_are_joined_from_many_parts(spark):
    # Made-up features, in more partitions than there are rows in some of them; and an empty layer.
    features = spark.range(1000).repartition(7).selectExpr("-id AS o", """concat('{"type":"Feature","id":', id, ',"name":"é, x"}') AS feature""")
    for layer, want in ((features, list(range(999, -1, -1))), (features.limit(0), [])):
        out = tempfile.mkdtemp(prefix="layer-")
        jobs.write_feature_collection(layer, out, "o")
        with open(os.path.join(out, "layer.geojson"), encoding="utf-8") as file:
            assert [f["id"] for f in json.load(file)["features"]] == want
