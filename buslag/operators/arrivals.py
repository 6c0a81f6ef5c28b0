"""Positions along a line and the moments runs reach them: stop arrivals and leg times.

A run's pings are placed on its trip's line as metres from the line's start.  Between two
pings the bus is taken to move evenly, so a point of the line is reached somewhere in the
first step that ends at or beyond it.  Steps and points of a run are sorted together by
position; one running window then hands each point its step, so no point is compared with
every ping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions import geo
from buslag.functions.time import add_seconds, seconds_between
from buslag.operators.shapes import shape_points
from buslag.schemas import RUN_KEY, SPAN

CONVERSION = geo.degree_conversion()
# Distance from the line and position on it, both in whole millimetres, share one long, so
# the nearest point is a plain min().  Positions take the low bits: up to 17,000 km.
_POSITION_BITS = 34


def line_vertices(points: DataFrame, order: str = "shape_pt_sequence") -> DataFrame:
    """Each vertex ``p`` of each ``shape_id``'s line with ``vertex_m``, the length of the line up to it."""
    w = Window.partitionBy("shape_id").orderBy(order)
    steps = points.withColumn("_step", F.coalesce(geo.pair_distance_m(F.lag("p").over(w), F.col("p")), F.lit(0.0)))
    return steps.withColumn("vertex_m", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_step")


def line_segments(vertices: DataFrame, order: str = "shape_pt_sequence") -> DataFrame:
    """Segments between neighbouring vertices; a line of one point has one segment without length."""
    w = Window.partitionBy("shape_id").orderBy(order)
    following = lambda c: F.coalesce(F.lead(c).over(w), F.col(c))
    ends = vertices.select("shape_id", F.col("p").alias("a"), following("p").alias("b"), F.col("vertex_m").alias("start_m"),
                           (following("vertex_m") - F.col("vertex_m")).alias("length_m"))
    return ends.select("shape_id", F.col("a.lon").alias("ax"), F.col("a.lat").alias("ay"), F.col("b.lon").alias("bx"),
                       F.col("b.lat").alias("by"), "length_m", "start_m")


def shape_segments(shapes: DataFrame) -> DataFrame:
    """Segments of every planned shape's line."""
    return line_segments(line_vertices(shape_points(shapes)))


def _nearest(pairs: DataFrame, keys: list[str], limit_m: float | None = None) -> DataFrame:
    """``position_m`` of the line's point nearest to each point (``lon``, ``lat``) joined with its segments.

    Of equally near points the first on the line counts; without one within ``limit_m`` it's NULL.
    """
    c = F.col
    kx, ky = geo.metres_per_degree(c("lat"))
    d = pairs.select(*keys, "length_m", "start_m", kx.alias("kx"), ky.alias("ky"), (c("bx") - c("ax")).alias("dx"), (c("by") - c("ay")).alias("dy"),
                     (c("lon") - c("ax")).alias("ex"), (c("lat") - c("ay")).alias("ey"))
    d = d.select(*keys, "length_m", "start_m", *((c(n) * c(k)).alias(n) for n, k in (("dx", "kx"), ("ex", "kx"), ("dy", "ky"), ("ey", "ky"))))
    d = d.withColumn("_l2", c("dx") * c("dx") + c("dy") * c("dy"))
    share = F.when(c("_l2") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (c("ex") * c("dx") + c("ey") * c("dy")) / c("_l2")))).otherwise(0.0)
    d = d.withColumn("_t", share)
    d = d.select(*keys, F.round(1000 * F.hypot(c("ex") - c("_t") * c("dx"), c("ey") - c("_t") * c("dy"))).cast("long").alias("_off"),
                 F.round(1000 * (c("start_m") + c("_t") * c("length_m"))).cast("long").alias("_pos"))
    packed = F.shiftleft("_off", _POSITION_BITS) + c("_pos")
    if limit_m is not None:
        packed = F.when(c("_off") <= round(1000 * limit_m), packed)
    best = d.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, (c("_best").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) / 1000).alias("position_m"))


def ping_positions(pings: DataFrame, trips: DataFrame, segments: DataFrame, radius_m: float = 50.0,
                   conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Each ping of a known trip with its position on the trip's line, NULL when farther than ``radius_m``.

    A grid equi-join brings each ping together with the segments near it only.
    """
    pad = 1.1 * radius_m / conversion.m2lon
    cell = 2 * pad
    reach = lambda a, b: F.sequence(F.floor((F.least(a, b) - pad) / cell), F.floor((F.greatest(a, b) + pad) / cell))
    near = segments.withColumn("cx", F.explode(reach("ax", "bx"))).withColumn("cy", F.explode(reach("ay", "by")))
    keys = [*RUN_KEY, "datetime"]
    placed = (pings.join(trips.select("scheduled_trip_id", "shape_id"), "scheduled_trip_id")
              .select(*keys, "shape_id", "lon", "lat", F.floor(F.col("lon") / cell).alias("cx"), F.floor(F.col("lat") / cell).alias("cy")))
    return _nearest(placed.join(near, ["shape_id", "cx", "cy"], "left"), keys, radius_m)


def run_steps(positions: DataFrame) -> DataFrame:
    """The steps in which each run got farther along its line than ever before.

    ``at`` and ``position_m`` are the step's end, ``from_at`` and ``from_m`` the ping before it
    (NULL for a run's first ping on the line).  A run without any ping on the line keeps one row
    with a NULL position, so that no run is lost.
    """
    w = Window.partitionBy(*RUN_KEY).orderBy(F.col("position_m").isNull(), "datetime")
    steps = positions.select(
        *RUN_KEY, "position_m", F.col("datetime").alias("at"), F.lag("position_m").over(w).alias("from_m"), F.lag("datetime").over(w).alias("from_at"),
        F.max("position_m").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_top"), F.row_number().over(w).alias("_n"))
    return steps.where("_n = 1 OR position_m > _top").drop("_top", "_n")


def reached_at(steps: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (run key, ``position_m`` and more) with ``reached_at``, when the run first got there.

    NULL if the run's first ping lies beyond the point, if no ping reaches it or without a position.
    """
    rest = [c for c in points.columns if c not in RUN_KEY]
    step = F.struct("position_m", "at", "from_m", "from_at")
    both = steps.where("position_m IS NOT NULL").select(*RUN_KEY, F.col("position_m").alias("_m"), step.alias("_step")).unionByName(
        points.select(*RUN_KEY, F.col("position_m").alias("_m"), F.struct(*rest).alias("_point")), allowMissingColumns=True)
    # Downwards, with a step ahead of the points at its end: the last step seen is the first that gets that far.
    w = Window.partitionBy(*RUN_KEY).orderBy(F.desc_nulls_last("_m"), F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_step", F.last("_step", ignorenulls=True).over(w)).where("_point IS NOT NULL")
    s = F.col("_step")
    share = (F.col("_m") - s["from_m"]) / (s["position_m"] - s["from_m"])
    moment = F.when(F.col("_m") == s["position_m"], s["at"]).when(
        s["from_at"].isNotNull(), add_seconds(s["from_at"], share * seconds_between(s["from_at"], s["at"])))
    return found.select(*RUN_KEY, *(F.col(f"_point.{c}").alias(c) for c in rest), F.when(F.col("_m").isNotNull(), moment).alias("reached_at"))


def planned_calls(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every trip's stops in the timetable; repeated rows count once."""
    calls = stop_times.select("transit_system", "trip_id", F.col("stop_sequence").try_cast("int").alias("stop_sequence"), "stop_id",
                              "arrival_time_seconds").distinct()
    return trips.select("scheduled_trip_id", "trip_id", "transit_system", "shape_id").join(calls, ["transit_system", "trip_id"])


def stop_positions(calls: DataFrame, stops: DataFrame, segments: DataFrame) -> DataFrame:
    """Position of each shape's stops on its line, from the line's point nearest to the stop."""
    keys = ["shape_id", "stop_id"]
    at = stops.where("stop_lon IS NOT NULL AND stop_lat IS NOT NULL").select(
        "stop_id", F.col("stop_lon").cast("double").alias("lon"), F.col("stop_lat").cast("double").alias("lat"))
    return _nearest(calls.select(*keys).distinct().join(at, "stop_id").join(segments, "shape_id"), keys)


def stop_arrivals(steps: DataFrame, calls: DataFrame, positions: DataFrame) -> DataFrame:
    """When each run reached each stop of its trip, and how many seconds late."""
    runs = steps.select(*RUN_KEY).distinct()
    points = runs.join(calls.join(positions, ["shape_id", "stop_id"], "left"), "scheduled_trip_id").select(
        *RUN_KEY, "transit_system", "stop_sequence", "stop_id", "position_m",
        add_seconds(F.to_date("trip_start_time").cast("timestamp_ntz"), F.col("arrival_time_seconds")).alias("due_at"))
    return reached_at(steps, points).select(
        "transit_system", "scheduled_trip_id", "trip_start_time", "vehicle_id", "stop_sequence", "stop_id", "due_at",
        F.col("reached_at").alias("arrived_at"), seconds_between(F.col("due_at"), F.col("reached_at")).alias("late_s"))


def running_times(arrivals: DataFrame, trips: DataFrame) -> DataFrame:
    """Planned and actual seconds between neighbouring stops, by route, direction and hour."""
    w = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    following = lambda c: F.lead(c).over(w)
    legs = arrivals.select("scheduled_trip_id", F.col("stop_id").alias("from_stop_id"), following("stop_id").alias("to_stop_id"),
                           F.hour("due_at").alias("hour"), seconds_between(F.col("due_at"), following("due_at")).alias("planned"),
                           seconds_between(F.col("arrived_at"), following("arrived_at")).alias("actual"))
    known = legs.where("planned IS NOT NULL AND actual IS NOT NULL").join(
        trips.select("scheduled_trip_id", "transit_system", "route_id", "direction_id"), "scheduled_trip_id")
    keys = ["transit_system", "route_id", "direction_id", "from_stop_id", "to_stop_id", "hour"]
    means = known.groupBy(*keys).agg(F.count("*").alias("n_legs"), F.avg("planned").alias("planned_s"), F.avg("actual").alias("actual_s"))
    return means.withColumn("gap_s", F.col("actual_s") - F.col("planned_s"))


def road_paths(edges: DataFrame) -> DataFrame:
    """Vertices of each shape's road path, its matched edges' lines joined in order; ``place`` orders them."""
    points = edges.select("shape_id", "edge_seq_num", F.posexplode("the_geom").alias("_n", "p"))
    return line_vertices(points.select("shape_id", "edge_seq_num", F.struct("edge_seq_num", "_n").alias("place"), "p"), "place")


def edge_crossings(steps: DataFrame, trips: DataFrame, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """When each run entered and left each edge of its road path, where both are known.

    Each shape's first and last edge are left out, as buses wait there.
    """
    ends = vertices.groupBy("shape_id", "edge_seq_num").agg(F.min("vertex_m").alias("from_m"), F.max("vertex_m").alias("to_m"))
    shape = Window.partitionBy("shape_id")
    inner = (edges.select("shape_id", "edge_seq_num", *SPAN, "length", F.min("edge_seq_num").over(shape).alias("_first"),
                          F.max("edge_seq_num").over(shape).alias("_last"))
             .where("edge_seq_num > _first AND edge_seq_num < _last").dropna(subset=SPAN).drop("_first", "_last")
             .join(ends, ["shape_id", "edge_seq_num"]))
    runs = steps.select(*RUN_KEY).distinct().join(trips.select("scheduled_trip_id", "shape_id"), "scheduled_trip_id")
    both = F.explode(F.array(F.struct(F.lit(True).alias("entry"), F.round("from_m", 3).alias("m")),
                             F.struct(F.lit(False).alias("entry"), F.round("to_m", 3).alias("m"))))
    points = runs.join(inner, "shape_id").select(*RUN_KEY, "edge_seq_num", *SPAN, "length", both.alias("_end"))
    moments = reached_at(steps, points.select(*RUN_KEY, "edge_seq_num", *SPAN, "length", "_end.entry", F.col("_end.m").alias("position_m")))
    return (moments.groupBy(*RUN_KEY, "edge_seq_num", *SPAN, "length")
            .agg(F.max(F.when(F.col("entry"), F.col("reached_at"))).alias("entered_at"),
                 F.max(F.when(~F.col("entry"), F.col("reached_at"))).alias("left_at"))
            .where("entered_at IS NOT NULL AND left_at IS NOT NULL"))


def span_speeds(crossings: DataFrame) -> DataFrame:
    """Mean speed on each road span by the hour in which buses entered it."""
    seconds = F.sum(seconds_between(F.col("entered_at"), F.col("left_at")))
    return (crossings.groupBy(*SPAN, F.hour("entered_at").alias("hour"))
            .agg(F.count("*").alias("n_crossings"), (3600 * F.sum("length") / F.nullif(seconds, F.lit(0.0))).alias("speed_kmh")))
