"""Table-writing jobs: the batch steps a data team schedules.

Each job reads inputs, runs the operators and writes its tables under an output
folder.  Appends are rerun-safe: rows that are already stored change nothing, and
only the partitions a run touches are read and rewritten.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslag.operators import delay, layers, matching, network, positions, service, shapes
from buslag.schemas import PING_KEY, RUN_KEY
from buslag.session import fresh_dir, materialize
from buslag.sources import gtfs, payloads, schedule, traces

log = logging.getLogger("buslag.jobs")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple = ()) -> None:
    """Replace a derived table, or append a batch (dynamic partition overwrite for reruns)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_feature_collection(features: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write a layer as one GeoJSON file, ``layer.geojson`` in the folder ``path``.

    Many tasks write the features in order as parts, each feature after a comma.  The parts are
    then copied one after another, without the first comma, between the collection's first and
    last characters.  No row and no memory ever holds the whole layer.
    """
    spark = features.sparkSession
    parts = fresh_dir(spark, "layer")
    ordered = features.orderBy(order_col) if order_col else features
    ordered.select(F.concat(F.lit(","), "feature")).write.option("lineSep", " ").text(parts)

    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    folder, target = hadoop.fs.Path(parts), hadoop.fs.Path(path, "layer.geojson")
    source = folder.getFileSystem(conf)
    held = sorted(f.getPath().getName() for f in source.listStatus(folder) if f.getLen() and f.getPath().getName().startswith("part-"))
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray(b'{"type":"FeatureCollection","features":['))
        for k, name in enumerate(held):
            part = source.open(hadoop.fs.Path(folder, name))
            try:
                part.seek(0 if k else 1)
                hadoop.io.IOUtils.copyBytes(part, out, 1 << 16, False)
            finally:
                part.close()
        out.write(bytearray(b"]}"))
    finally:
        out.close()
    source.delete(folder, True)


# Schedule -------------------------------------------------------------------

def gtfs_load_job(spark: SparkSession, csv_folder: str, out: str, transit_system: str | None = None) -> DataFrame:
    """Load trips, shapes and stops from GTFS files, replacing earlier rows, and
    write the reduced trips table.  Coordinates stay decimal(10,6)."""
    tables = {t: gtfs.read_gtfs_csv(spark, csv_folder, t, transit_system) for t in gtfs.GTFS_TABLES}
    for name, df in tables.items():
        write_table(df, os.path.join(out, name))
    reduced = matching.reduce_trips(spark.read.parquet(os.path.join(out, "trips")))
    write_table(reduced, os.path.join(out, "trips_reduced"))
    return spark.read.parquet(os.path.join(out, "trips_reduced"))


def shape_prep_job(spark: SparkSession, shapes_df: DataFrame, stops: DataFrame, out: str) -> None:
    """Write the stop-free shape points and their lines with the simplified form."""
    write_table(shapes.shapes_without_stops(shapes_df, stops), os.path.join(out, "shapes_stops_removed"))
    kept = spark.read.parquet(os.path.join(out, "shapes_stops_removed"))
    write_table(shapes.prepared_lines(kept), os.path.join(out, "shape_stops_removed_line"))


def matcher_requests_job(lines: DataFrame, out: str) -> None:
    """Write one request file per shape chunk (a folder per shape and chunk)."""
    req = shapes.matcher_requests(shapes.shape_chunks(lines))
    (req.repartition("shape_id", "chunk_num").write.mode("overwrite")
     .partitionBy("shape_id", "chunk_num").json(out))


# Positions ---------------------------------------------------------------------

def merge_earliest(fresh: DataFrame, path: str, keys: list[str], order: str, partition: str) -> DataFrame:
    """Merge rows into a keyed table in which, of all rows of a key, the one with the smallest ``order`` counts.

    Returns the rows that were new or replaced a stored one.  Only partitions with such rows are
    rewritten, so deliveries may come in any order, overlap or repeat.  A key's rows must agree
    on ``partition``.
    """
    stored = _read_or_none(fresh.sparkSession, path)
    if stored is None:
        write_table(fresh, path, partition_by=(partition,))
        return fresh.sparkSession.read.parquet(path)
    # Joining on the partition column lets only the touched partitions be read.
    known = stored.join(F.broadcast(fresh.select(partition).distinct()), partition, "left_semi")
    known = known.select(*keys, F.col(order).alias("_stored"))
    changed = materialize(fresh.join(known, keys, "left").where(F.col("_stored").isNull() | (F.col(order) < F.col("_stored"))).select(fresh.columns))
    touched = F.broadcast(changed.select(partition).distinct())
    kept = stored.join(touched, partition, "left_semi").join(changed.select(*keys), keys, "left_anti")
    # The new partitions are complete in the checkpoint folder before any stored one is replaced.
    merged = materialize(kept.select(fresh.columns).unionByName(changed))
    if not merged.isEmpty():
        write_table(merged, path, partition_by=(partition,))
    return changed


def position_ingest_job(spark: SparkSession, reports: DataFrame, out: str) -> DataFrame:
    """Merge reports into the pings table (partitioned by service date), quarantine rows that
    cannot be stored and bring the runs table up to date.

    Each ping keeps the values of its earliest poll, whatever order the deliveries come in.
    Returns the pings added or changed; running it again on the same reports changes nothing.
    """
    pings_path, runs_path, quarantine_path = (os.path.join(out, t) for t in ("pings", "runs", "report_quarantine"))
    fresh = positions.service_date(positions.position_ingest(reports, keep_poll=True))
    changed = merge_earliest(fresh, pings_path, PING_KEY, "poll_id", "service_date")

    bad = positions.report_quarantine(reports).distinct()
    stored = _read_or_none(spark, quarantine_path)
    if stored is not None:
        bad = materialize(bad.subtract(stored.select(bad.columns)))
    write_table(bad, quarantine_path, mode="append")

    # A run belongs to one service date, so only the runs of delivered dates are summed up again: also
    # those without changes, as an earlier call may have been stopped before it got here.
    dates = F.broadcast(fresh.select("service_date").distinct())
    touched = spark.read.parquet(pings_path).join(dates, "service_date", "left_semi")
    write_table(positions.service_date(positions.runs_of(touched)), runs_path, partition_by=("service_date",))
    collisions = positions.run_id_collisions(spark.read.parquet(runs_path)).count()
    if collisions:
        raise RuntimeError(f"{collisions} run ids are shared by different runs")
    return changed


def schedule_load_job(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Replace the tables of all further schedule files and return the stop times."""
    for name in schedule.COLUMNS:
        write_table(schedule.schedule_table(files, name), os.path.join(out, name))
    return schedule.stop_times(files)


def service_delivered_job(delivery: DataFrame, out: str) -> DataFrame:
    """Write due and run trips by route and hour and the list of missed trips; return the former."""
    write_table(delivery, os.path.join(out, "trip_delivery"))
    stored = delivery.sparkSession.read.parquet(os.path.join(out, "trip_delivery"))
    write_table(service.missed_trips(stored), os.path.join(out, "missed_trips"))
    write_table(service.service_delivered(stored), os.path.join(out, "service_delivered"))
    return stored.sparkSession.read.parquet(os.path.join(out, "service_delivered"))


# Network -----------------------------------------------------------------------

def edge_build_job(spark: SparkSession, responses: DataFrame, roads: DataFrame, out: str) -> DataFrame:
    """Write matched shape points, match details, matched edges, road points, edge
    spans and the edges-with-spans table that ping matching reads."""
    parsed = traces.parse_responses(responses)
    failed = parsed.groupBy("shape_id").agg(F.max("has_edges").alias("ok")).where(~F.col("ok"))
    failed_path = os.path.join(out, "failed_shapes")
    write_table(failed.select("shape_id"), failed_path)
    n_failed = spark.read.parquet(failed_path).count()
    if n_failed:
        log.warning("%s shapes have no stored response with edges; they are listed in %s", n_failed, failed_path)
    write_table(traces.trace_shape_decode(responses), os.path.join(out, "matched_shape"))
    write_table(traces.trace_points_parse(responses), os.path.join(out, "matched_point"))
    write_table(traces.shape_match_import(responses), os.path.join(out, "matched_ways"))
    write_table(network.road_points(roads), os.path.join(out, "road_points"))
    edges = spark.read.parquet(os.path.join(out, "matched_ways"))
    points = spark.read.parquet(os.path.join(out, "road_points"))
    write_table(network.edge_spans(network.edge_endpoints(edges), points), os.path.join(out, "edge_spans"))
    spans = spark.read.parquet(os.path.join(out, "edge_spans"))
    write_table(network.edge_span_build(edges, spans), os.path.join(out, "edges"))
    write_table(network.bus_layer(roads, edges), os.path.join(out, "bus_layer"))
    return spark.read.parquet(os.path.join(out, "edges"))


# Matching ------------------------------------------------------------------------

def match_job(spark: SparkSession, pings: DataFrame, trips: DataFrame, edges: DataFrame,
              lengths: DataFrame, out: str, start=None, end=None) -> DataFrame:
    """Match every run with a ping in [start, end] that has no matched rows yet and
    append its rows to the matched table, partitioned by date.  A rerun adds nothing.
    Returns the rows added, read from that table.

    Whole runs are matched: a run is chosen by any ping in the slice, then all its
    pings are used, so no run is cut at the slice boundary.
    """
    matched_path = os.path.join(out, "matched")
    chosen = delay.time_slice(pings, start, end).select(*RUN_KEY).distinct()
    done = _read_or_none(spark, matched_path)
    if done is not None:
        chosen = chosen.join(done.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti")
    todo = pings.join(chosen, RUN_KEY, "left_semi")
    rows = matching.match_runs(todo, trips, edges, lengths).withColumn("date", F.to_date("trip_start_time"))
    write_table(rows, matched_path, mode="append", partition_by=("date",))
    stored = _read_or_none(spark, matched_path)
    if stored is None:
        return rows
    rows = stored.join(chosen, RUN_KEY, "left_semi")
    counts = (rows.agg(F.count_distinct("shape_id").alias("shapes"), F.count_distinct("route_id").alias("routes"),
                       F.count_distinct(*RUN_KEY).alias("runs")).first())
    log.info("matched %s shapes, %s routes, %s runs", counts.shapes, counts.routes, counts.runs)
    return rows


def run_signatures(pings: DataFrame, trips: DataFrame, edges: DataFrame, lengths: DataFrame) -> DataFrame:
    """One ``signature`` per run of a known trip; it differs once a ping, the trip or its shape's edges do."""
    digest = lambda df: F.bit_xor(F.xxhash64(*sorted(df.columns)))
    lines = edges.groupBy("shape_id").agg(digest(edges).alias("_edges")).join(lengths, "shape_id", "full")
    known = trips.select("scheduled_trip_id", "shape_id", F.xxhash64(*sorted(trips.columns)).alias("_trip")).join(lines, "shape_id", "left")
    runs = pings.groupBy(*RUN_KEY).agg(digest(pings).alias("_pings"), F.count("*").alias("_n")).join(known, "scheduled_trip_id")
    return runs.select(*RUN_KEY, F.xxhash64("_pings", "_n", "_trip", "_edges", F.round("length_km", 6)).alias("signature"))


def rematch_job(spark: SparkSession, pings: DataFrame, trips: DataFrame, edges: DataFrame, lengths: DataFrame, out: str) -> DataFrame:
    """Match whole runs that are new or whose inputs changed since their last match; return all matched rows.

    The table ``day_matched`` holds each run's rows with the signature of what they were made from,
    or one row without a run id if matching gives none.  Rows and signatures are thus
    written in one step, and a stopped job finds what is left to do.  ``pings`` are the whole service
    dates to look at, with their ``service_date``; days without changes aren't rewritten.
    """
    path = os.path.join(out, "day_matched")
    plain = pings.drop("service_date", "poll_id")
    current = materialize(positions.service_date(run_signatures(plain, trips, edges, lengths)))
    stored = _read_or_none(spark, path)
    todo = current
    if stored is not None:
        todo = materialize(current.join(stored.select(*RUN_KEY, "signature").distinct(), [*RUN_KEY, "signature"], "left_anti"))
    rows = matching.match_runs(plain.join(todo.select(*RUN_KEY), RUN_KEY, "left_semi"), trips, edges, lengths)
    fresh = todo.join(rows, RUN_KEY, "left")
    if stored is not None:
        kept = stored.join(F.broadcast(todo.select("service_date").distinct()), "service_date", "left_semi").join(todo.select(*RUN_KEY), RUN_KEY, "left_anti")
        # Complete in the checkpoint folder before any stored day is replaced.
        fresh = materialize(kept.select(fresh.columns).unionByName(fresh))
    if stored is None or not fresh.isEmpty():
        write_table(fresh, path, partition_by=("service_date",))
    log.info("matched %s runs anew", todo.count())
    return spark.read.parquet(path).where("run_id IS NOT NULL").select(rows.columns)


# Delay -------------------------------------------------------------------------

def delay_day_job(spark: SparkSession, reports: DataFrame, polls: DataFrame, trips: DataFrame, shapes_df: DataFrame,
                  responses: DataFrame, roads: DataFrame, out: str) -> DataFrame:
    """Build a service day's delay tables from raw inputs, up to the spans that add most delay in each rush.

    ``reports`` are flattened reports and ``polls`` raw poll bodies; where both of one delivery hold a
    bus in a poll, the flattened report counts.  Deliveries may come in any order, overlap or repeat, and a job that
    was stopped anywhere is simply started again: each step only adds what its table lacks or
    replaces a table that follows from stored ones.  Returns the ranked spans.
    """
    def store(df: DataFrame, name: str) -> DataFrame:
        write_table(df, os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    def tell(name: str) -> DataFrame:
        table = spark.read.parquet(os.path.join(out, name))
        log.info("%s: %s rows", name, table.count())
        return table

    rejects = payloads.payload_rejects(polls)
    known = _read_or_none(spark, os.path.join(out, "payload_rejects"))
    write_table(rejects if known is None else materialize(rejects.select(known.columns).subtract(known)),
                os.path.join(out, "payload_rejects"), mode="append")
    parsed = payloads.positions_parse(polls).join(reports.select("poll_id", "vehicle_id").distinct(), ["poll_id", "vehicle_id"], "left_anti")
    delivered = materialize(reports.unionByName(parsed.select(reports.columns)))
    position_ingest_job(spark, delivered, out)
    for name in ("payload_rejects", "report_quarantine", "runs"):
        tell(name)

    reduced = store(matching.reduce_trips(trips), "trips_reduced")
    edge_build_job(spark, responses, roads, out)
    dates = positions.service_date(delivered.where("trip_start_time IS NOT NULL")).select("service_date").distinct()
    pings = tell("pings").join(F.broadcast(dates), "service_date", "left_semi")
    rematch_job(spark, pings, reduced, tell("edges"), shapes.shape_lengths(shapes.shape_lines(shapes_df)), out)
    matched = tell("day_matched").where("run_id IS NOT NULL")
    store(delay.peak_way_hotspots(matched, roads), "peak_way_hotspots")
    return tell("peak_way_hotspots")


def delay_job(spark: SparkSession, matched: DataFrame, roads: DataFrame, edges: DataFrame, out: str,
              start=delay.DEFAULT_SLICE[0], end=delay.DEFAULT_SLICE[1]) -> None:
    """Write the way and edge deviation change tables, the ranked spans with lines,
    the ranked edges, the daily way deviation table, the ping segment table and the
    hotspot FeatureCollection."""
    write_table(delay.way_deviation_change(matched, start, end), os.path.join(out, "way_deviation_change"))
    changes = spark.read.parquet(os.path.join(out, "way_deviation_change"))
    write_table(delay.way_hotspots(changes, roads), os.path.join(out, "way_hotspots"))
    write_table(delay.edge_deviation_change(matched), os.path.join(out, "edge_deviation_change"))
    edge_changes = spark.read.parquet(os.path.join(out, "edge_deviation_change"))
    write_table(delay.edge_hotspots(edge_changes, edges), os.path.join(out, "edge_hotspots"))
    write_table(delay.way_deviation_daily(matched, edges), os.path.join(out, "way_deviation"))
    write_table(delay.ping_segments(matched, network.road_segments(roads)), os.path.join(out, "ping_segments"))
    hot = spark.read.parquet(os.path.join(out, "way_hotspots"))
    write_feature_collection(layers.hotspot_geojson(hot), os.path.join(out, "hotspots_geojson"))


def bus_layer_export_job(layer: DataFrame, out: str, k: int = 9000) -> None:
    """Write the k nearest bus-layer roads as one FeatureCollection, in rank order."""
    write_feature_collection(layers.bus_layer_features(network.nearest_roads(layer, k=k)), out, "rank")
