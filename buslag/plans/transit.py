"""Query plans over one folder of stored tables.

``TransitData`` derives the shared intermediate frames lazily (stored pings,
reduced trips, matched edges with spans, matched pings); each query function
below takes ``(spark, data_dir)`` and returns one DataFrame.  Tables that several
steps of a plan read (matched edges, the runs' progress along their lines) are
computed once and stored under the checkpoint folder when the plan is built.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslag.operators import arrivals, delay, forecast, layers, mapmatch, matching, network, positions, service, shapes, transfers
from buslag.plans import jobs
from buslag.sources import payloads, schedule, shapefile, steps, traces
from buslag.session import broadcast_if_small, fresh_dir, materialize
from buslag.schemas import PING_KEY
from buslag.sources.tables import Sources

ROUTE_DEFAULT = "80"
PENDING_SLICE = ("2026-03-04 15:30:00", "2026-03-04 19:30:00")
SERVICE_DAY = date(2026, 3, 4)
STREET_DEFAULT = "Juniper St NW"
# Largest matched edge table broadcast to every task (rows of about 300 bytes).
EDGE_BROADCAST_ROWS = 200_000


class TransitData(Sources):
    """Stored tables of one folder plus the derived frames the queries share."""

    @cached_property
    def pings(self) -> DataFrame:
        return positions.position_ingest(self.vehicle_reports)

    @cached_property
    def track_pings(self) -> DataFrame:
        return positions.track_pings(self.vehicle_reports)

    @cached_property
    def all_pings(self) -> DataFrame:
        """Stored pings of the flattened reports and of the raw poll bodies together."""
        parsed = payloads.positions_parse(self.poll_payloads)
        return positions.position_ingest(self.vehicle_reports.unionByName(parsed))

    @cached_property
    def stop_times(self) -> DataFrame:
        return schedule.stop_times(self.table("schedule_files"))

    @cached_property
    def shape_segments(self) -> DataFrame:
        return arrivals.shape_segments(self.shapes)

    @cached_property
    def run_steps(self) -> DataFrame:
        """Stored once: both the runs and their progress are read from it."""
        placed = arrivals.ping_positions(self.all_pings.select(*PING_KEY, "lon", "lat"), self.reduced_trips, self.shape_segments)
        return materialize(arrivals.run_steps(placed))

    @cached_property
    def planned_calls(self) -> DataFrame:
        return arrivals.planned_calls(self.reduced_trips, self.stop_times)

    @cached_property
    def stop_arrivals(self) -> DataFrame:
        places = arrivals.stop_positions(self.planned_calls, self.stops, self.shape_segments)
        return arrivals.stop_arrivals(self.run_steps, self.planned_calls, places)

    @cached_property
    def due_trips(self) -> DataFrame:
        calendars = (schedule.schedule_table(self.table("schedule_files"), name) for name in ("calendar", "calendar_dates"))
        return service.due_trips(self.trips, service.running_services(*calendars, SERVICE_DAY))

    @cached_property
    def due_calls(self) -> DataFrame:
        return transfers.due_calls(self.planned_calls, self.due_trips)

    @cached_property
    def actual_calls(self) -> DataFrame:
        return transfers.actual_calls(self.stop_arrivals, SERVICE_DAY)

    @cached_property
    def trip_delivery(self) -> DataFrame:
        named = self.vehicle_reports.select("scheduled_trip_id").union(
            payloads.positions_parse(self.poll_payloads).select("scheduled_trip_id"))
        return service.trip_delivery(self.due_trips, self.reduced_trips, self.stop_times, named)

    @cached_property
    def reduced_trips(self) -> DataFrame:
        return matching.reduce_trips(self.trips)

    @cached_property
    def shape_lines(self) -> DataFrame:
        return shapes.shape_lines(self.shapes)

    @cached_property
    def shape_lengths(self) -> DataFrame:
        return shapes.shape_lengths(self.shape_lines)

    @cached_property
    def decoded_shapes(self) -> DataFrame:
        return traces.trace_shape_decode(self.trace_responses)

    @cached_property
    def imported_edges(self) -> DataFrame:
        return traces.shape_match_import(self.trace_responses)

    @cached_property
    def road_points(self) -> DataFrame:
        return network.road_points(self.roads)

    @cached_property
    def edge_spans(self) -> DataFrame:
        return network.edge_spans(network.edge_endpoints(self.imported_edges), self.road_points)

    @cached_property
    def edges(self) -> DataFrame:
        """The matched edge table, computed once and broadcast when its row count is
        within bounds.

        It grows with the street network, not with the pings, and several steps of a
        plan read it, so it is checkpointed once.  Without the hint the planner cannot
        size it (it is derived from JSON through joins) and would shuffle the pings to
        meet it.
        """
        built = materialize(network.edge_span_build(self.imported_edges, self.edge_spans))
        return broadcast_if_small(built, EDGE_BROADCAST_ROWS)

    @cached_property
    def snapped(self) -> DataFrame:
        return matching.snap_pings(self.track_pings, self.reduced_trips, self.edges, keep_trip=True)

    @cached_property
    def matched(self) -> DataFrame:
        return matching.match_runs(self.track_pings, self.reduced_trips, self.edges, self.shape_lengths)

    @cached_property
    def edge_changes(self) -> DataFrame:
        return delay.edge_deviation_change(self.matched)

    def way_changes(self, start=delay.DEFAULT_SLICE[0], end=delay.DEFAULT_SLICE[1]) -> DataFrame:
        return delay.way_deviation_change(self.matched, start, end)

    @cached_property
    def headways(self) -> DataFrame:
        return delay.headways(self.matched)

    @cached_property
    def bus_layer(self) -> DataFrame:
        return network.bus_layer(self.roads, traces.trace_edges_parse(self.trace_responses))


def _data(spark: SparkSession, data_dir: str) -> TransitData:
    return TransitData(spark, data_dir)


# Schedule and shapes ---------------------------------------------------------

def gtfs_load(spark, data_dir):
    """Reduced trips: one row per scheduled trip from the schedule tables."""
    return _data(spark, data_dir).reduced_trips


def shape_routes(spark, data_dir):
    """Distinct (shape_id, route_id) pairs of the trips table."""
    t = _data(spark, data_dir).trips
    return t.where(F.col("shape_id").isNotNull() & F.col("route_id").isNotNull()).select(
        "shape_id", "route_id").distinct()


def shape_lines(spark, data_dir):
    return _data(spark, data_dir).shape_lines


def shape_lengths(spark, data_dir):
    return _data(spark, data_dir).shape_lengths


def shapes_without_stops(spark, data_dir):
    d = _data(spark, data_dir)
    return shapes.shapes_without_stops(d.shapes, d.stops)


def shape_simplify(spark, data_dir):
    return shapes.shape_simplify(_data(spark, data_dir).shape_lines)


def shape_prep(spark, data_dir):
    d = _data(spark, data_dir)
    return shapes.shape_prep(d.shapes, d.stops)


def shape_chunks(spark, data_dir):
    return shapes.shape_chunks(_data(spark, data_dir).shape_lines)


def matcher_requests(spark, data_dir):
    return shapes.matcher_requests(shapes.shape_chunks(_data(spark, data_dir).shape_lines))


def shape_traffic(spark, data_dir):
    d = _data(spark, data_dir)
    return matching.shape_traffic(d.pings, d.reduced_trips, d.shapes)


# Positions --------------------------------------------------------------------

def position_ingest(spark, data_dir):
    return _data(spark, data_dir).pings


def assign_runs(spark, data_dir):
    return positions.runs_of(_data(spark, data_dir).pings)


def latest_positions(spark, data_dir):
    return positions.latest_positions(_data(spark, data_dir).pings)


def unknown_trip_reports(spark, data_dir):
    d = _data(spark, data_dir)
    return positions.unknown_trip_reports(d.vehicle_reports, d.trips)


def feed_staleness(spark, data_dir):
    return positions.feed_staleness(_data(spark, data_dir).vehicle_reports)


def report_quarantine(spark, data_dir):
    return positions.report_quarantine(_data(spark, data_dir).vehicle_reports)


def snapshot_diff(spark, data_dir):
    return positions.snapshot_diff(_data(spark, data_dir).vehicle_reports)


def poll_stats(spark, data_dir):
    return positions.poll_stats(_data(spark, data_dir).vehicle_reports)


def run_delay_gain(spark, data_dir):
    return positions.run_delay_gain(_data(spark, data_dir).pings)


def route_delay_summary(spark, data_dir):
    return positions.route_delay_summary(positions.run_delay_gain(_data(spark, data_dir).pings))


def route_vehicles_approx(spark, data_dir):
    return positions.route_vehicles_approx(_data(spark, data_dir).vehicle_reports)


def positions_parse(spark, data_dir):
    return payloads.positions_parse(_data(spark, data_dir).poll_payloads)


def payload_rejects(spark, data_dir):
    return payloads.payload_rejects(_data(spark, data_dir).poll_payloads)


# Matcher responses and the road network ----------------------------------------

def trace_edges_parse(spark, data_dir):
    return traces.trace_edges_parse(_data(spark, data_dir).trace_responses)


def trace_points_parse(spark, data_dir):
    return traces.trace_points_parse(_data(spark, data_dir).trace_responses)


def trace_shape_decode(spark, data_dir):
    return _data(spark, data_dir).decoded_shapes


def shape_match_import(spark, data_dir):
    return _data(spark, data_dir).imported_edges


def match_coverage_audit(spark, data_dir):
    d = _data(spark, data_dir)
    return traces.match_coverage_audit(d.shapes, d.trace_responses)


def road_points(spark, data_dir):
    return _data(spark, data_dir).road_points


def road_segments(spark, data_dir):
    return network.road_segments(_data(spark, data_dir).roads)


def edge_endpoints(spark, data_dir):
    return network.edge_endpoints(_data(spark, data_dir).imported_edges)


def edge_spans(spark, data_dir):
    return _data(spark, data_dir).edge_spans


def edge_span_build(spark, data_dir):
    return _data(spark, data_dir).edges


def bus_layer(spark, data_dir):
    return _data(spark, data_dir).bus_layer


def nearest_roads(spark, data_dir):
    return network.nearest_roads(_data(spark, data_dir).bus_layer).drop("the_geom")


def bus_layer_export(spark, data_dir):
    return layers.bus_layer_features(network.nearest_roads(_data(spark, data_dir).bus_layer))


def street_ranking(spark, data_dir):
    return delay.street_ranking(_data(spark, data_dir).edges)


# Matching ---------------------------------------------------------------------

def snap_pings(spark, data_dir):
    return _data(spark, data_dir).snapped.drop("trip_shape_id", "route_id")


def fill_edge_gaps(spark, data_dir):
    d = _data(spark, data_dir)
    return matching.fill_edge_gaps(d.track_pings, d.reduced_trips, d.edges)


def match_runs(spark, data_dir):
    return _data(spark, data_dir).matched


def snap_quality(spark, data_dir):
    return matching.snap_quality(_data(spark, data_dir).snapped)


def run_edge_coverage(spark, data_dir):
    d = _data(spark, data_dir)
    return matching.run_edge_coverage(d.matched, d.reduced_trips, d.edges)


def pending_runs(spark, data_dir):
    d = _data(spark, data_dir)
    return matching.pending_runs(d.pings, d.reduced_trips, *PENDING_SLICE, route_id=ROUTE_DEFAULT)


def pending_shapes(spark, data_dir):
    d = _data(spark, data_dir)
    return matching.pending_shapes(d.pings, d.reduced_trips, d.shape_lengths, *PENDING_SLICE)


def matched_shape_trips(spark, data_dir):
    d = _data(spark, data_dir)
    return matching.matched_shape_trips(d.pings, d.reduced_trips, d.decoded_shapes, d.shape_lengths)


# Delay ------------------------------------------------------------------------

def way_deviation_change(spark, data_dir):
    return _data(spark, data_dir).way_changes()


def way_hotspots(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.way_hotspots(d.way_changes(), d.roads)


def peak_way_hotspots(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.peak_way_hotspots(d.matched, d.roads)


def delay_day_build(spark, data_dir):
    """Ranked spans of each rush, built from all raw inputs by the day's job in a folder of its own."""
    d = _data(spark, data_dir)
    return jobs.delay_day_job(spark, d.vehicle_reports, d.poll_payloads, d.trips, d.shapes, d.trace_responses, d.roads, fresh_dir(spark, "delay-day"))


def route_way_hotspots(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.route_way_hotspots(d.way_changes(), d.reduced_trips)


def span_delay_quantiles(spark, data_dir):
    return delay.span_delay_quantiles(_data(spark, data_dir).way_changes(None, None))


def edge_deviation_change(spark, data_dir):
    return _data(spark, data_dir).edge_changes


def edge_hotspots(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.edge_hotspots(d.edge_changes, d.edges)


def cumulative_delay(spark, data_dir):
    return delay.cumulative_delay(_data(spark, data_dir).edge_changes)


def way_deviation_daily(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.way_deviation_daily(d.matched, d.edges)


def headways(spark, data_dir):
    return _data(spark, data_dir).headways


def bus_bunching(spark, data_dir):
    return delay.bus_bunching(_data(spark, data_dir).headways)


def street_delay_ranking(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.street_delay_ranking(d.edge_changes, d.edges)


def ping_segments(spark, data_dir):
    d = _data(spark, data_dir)
    return delay.ping_segments(d.matched, network.road_segments(d.roads))


def hotspot_geojson(spark, data_dir):
    d = _data(spark, data_dir)
    return layers.hotspot_geojson(delay.way_hotspots(d.way_changes(), d.roads))


def route_layers(spark, data_dir):
    d = _data(spark, data_dir)
    return layers.route_layers(ROUTE_DEFAULT, d.trips, d.shape_lines, d.decoded_shapes, d.pings)


def road_trajectories(spark, data_dir):
    """Only trips whose shape uses the street can have pings on it, so only their runs are matched."""
    d = _data(spark, data_dir)
    ways = layers.street_ways(d.roads, STREET_DEFAULT)
    shapes_there = d.edges.join(ways, "way_id", "left_semi").select("shape_id").distinct()
    trips = d.reduced_trips.join(shapes_there, "shape_id", "left_semi")
    pings = d.track_pings.join(trips, "scheduled_trip_id", "left_semi")
    return layers.road_trajectories(matching.match_runs(pings, trips, d.edges, d.shape_lengths), pings, d.roads, STREET_DEFAULT)


def shape_map_match(spark, data_dir):
    """Planned shapes snapped offline to paths over the road network, as edges."""
    d = _data(spark, data_dir)
    return mapmatch.shape_map_match(d.shape_lines, d.roads)


def schedule_load(spark, data_dir):
    """Stop times of every system's schedule files."""
    return schedule.stop_times(read_stored(spark, data_dir, "schedule_files"))


def schedule_audit(spark, data_dir):
    """Schedule values that name a route, calendar, trip, stop or agency the feed lacks."""
    d = _data(spark, data_dir)
    return schedule.schedule_audit(d.table("schedule_files"), d.trips, d.stops)


def stop_arrivals(spark, data_dir):
    """When each bus reached each stop of its trip, and how many seconds late."""
    return _data(spark, data_dir).stop_arrivals


def running_times(spark, data_dir):
    """Planned and actual time between neighbouring stops, by route and hour."""
    d = _data(spark, data_dir)
    return arrivals.running_times(d.stop_arrivals, d.reduced_trips)


def service_delivered(spark, data_dir):
    """Rush-hour trips that were due, ran and were missed, by route and hour."""
    return service.service_delivered(_data(spark, data_dir).trip_delivery)


def excess_wait(spark, data_dir):
    """Waits of riders beyond what the timetable promises, by stop and rush period."""
    d = _data(spark, data_dir)
    return service.excess_wait(d.stop_arrivals, d.planned_calls, d.due_trips, d.reduced_trips, SERVICE_DAY)


def layover_recovery(spark, data_dir):
    """Lateness shed between two trips of a bus, by route and hour."""
    d = _data(spark, data_dir)
    return positions.layover_recovery(d.all_pings, d.reduced_trips)


def missed_connections(spark, data_dir):
    """Timetabled changes between routes, and how many of them riders missed."""
    d = _data(spark, data_dir)
    return transfers.missed_connections(d.due_calls, d.actual_calls, d.reduced_trips, d.stops)


def reach_loss(spark, data_dir):
    """Stops within half an hour of each stop in the morning rush, as planned and as buses ran."""
    d = _data(spark, data_dir)
    return transfers.reach_loss(d.due_calls, d.actual_calls, d.stops)


def span_speeds(spark, data_dir):
    """Mean bus speed on each road span by hour."""
    d = _data(spark, data_dir)
    vertices = arrivals.road_paths(d.edges)
    placed = arrivals.ping_positions(d.all_pings.select(*PING_KEY, "lon", "lat"), d.reduced_trips, arrivals.line_segments(vertices, "place"))
    return arrivals.span_speeds(arrivals.edge_crossings(materialize(arrivals.run_steps(placed)), d.reduced_trips, d.edges, vertices))


def deviation_forecast(spark, data_dir):
    """How late each evening bus will be ten minutes on, learned from the morning."""
    return forecast.deviation_forecast(_data(spark, data_dir).all_pings, f"{SERVICE_DAY} 12:00:00")


def roads_load(spark, data_dir):
    """Roads of the stored shapefiles."""
    return shapefile.roads_from_files(read_stored(spark, data_dir, "road_files"))


def match_steps_flatten(spark, data_dir):
    """Route steps of the second matching service as GeoJSON features."""
    return steps.match_steps_flatten(read_stored(spark, data_dir, "step_responses"))


def read_stored(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
