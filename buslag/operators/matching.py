"""Ping matching: snap stored pings to their shape's matched edges, fill skipped
edges, add route and trip progress, and the bookkeeping around which runs and
shapes still need matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions import geo
from buslag.schemas import EDGE_ATTRS, MATCHED_COLUMNS, RUN_KEY

CONVERSION = geo.degree_conversion()

TRIP_COLUMNS = ["scheduled_trip_id", "trip_id", "route_id", "service_id", "shape_id", "direction_id",
                "trip_headsign", "transit_system"]


def reduce_trips(trips: DataFrame) -> DataFrame:
    """One trip row per scheduled_trip_id: the smallest service_id, then trip_id.

    A scheduled trip can be listed under several calendars or repeated exactly;
    keeping one row stops joins on scheduled_trip_id from inflating counts.
    """
    rest = [c for c in TRIP_COLUMNS if c not in ("scheduled_trip_id", "service_id", "trip_id")]
    best = (trips.where(F.col("scheduled_trip_id").isNotNull())
            .groupBy("scheduled_trip_id")
            .agg(F.min(F.struct("service_id", "trip_id", *rest)).alias("t")))
    return best.select("scheduled_trip_id", *[F.col(f"t.{c}").alias(c) for c in TRIP_COLUMNS[1:]])


def edge_segment_cells(edges: DataFrame, pad_deg: float, cell_deg: float) -> DataFrame:
    """Each segment of each edge line, copied into every grid cell its padded box touches.

    A point within ``pad_deg`` of a segment lies in one of those cells, so a ping
    needs to look up its own cell only.
    """
    segs = edges.select("shape_id", "edge_seq_num",
                        F.explode(geo.line_segments(F.col("the_geom"))).alias("s")).select(
        "shape_id", "edge_seq_num", "s.ax", "s.ay", "s.bx", "s.by")

    def cells(lo, hi):
        return F.sequence(F.floor((lo - pad_deg) / cell_deg), F.floor((hi + pad_deg) / cell_deg))

    return (segs
            .withColumn("cx", F.explode(cells(F.least("ax", "bx"), F.greatest("ax", "bx"))))
            .withColumn("cy", F.explode(cells(F.least("ay", "by"), F.greatest("ay", "by")))))


def edges_by_cell(edges: DataFrame, pad_deg: float, cell_deg: float) -> DataFrame:
    """Per shape and grid cell one row: ``near``, the edges there, each with its segments.

    A cell is little wider than the padding, so the road network bounds what it holds.
    """
    cell = ["shape_id", "cx", "cy"]
    line = F.struct("ax", "ay", (F.col("bx") - F.col("ax")).alias("dx"), (F.col("by") - F.col("ay")).alias("dy"))
    return (edge_segment_cells(edges, pad_deg, cell_deg).repartition(*cell)
            .groupBy(*cell, "edge_seq_num").agg(F.collect_set(line).alias("lines"))
            .groupBy(*cell).agg(F.collect_list(F.struct("edge_seq_num", "lines")).alias("near")))


# Edge numbers and whole-metre distances are packed into one long so the
# nearest-edge choice is a plain minimum of fixed-width values: the distance takes
# the high bits, the edge number the low 32 bits.
_EDGE_BITS = 32


def _pack(dist: F.Column, edge: F.Column) -> F.Column:
    return F.shiftleft(dist.cast("long"), _EDGE_BITS) + edge.cast("long")


def _unpack_dist(key: F.Column) -> F.Column:
    return F.shiftright(key, _EDGE_BITS).cast("double")


def _unpack_edge(key: F.Column) -> F.Column:
    return key.bitwiseAND(F.lit((1 << _EDGE_BITS) - 1))


def nearest_edges(pings: DataFrame, trips: DataFrame, edges: DataFrame, radius_m: float = 50.0,
                  conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Per ping of a known trip: the chosen edge_seq_num and dist_meters (NULL when none).

    Candidates are edges of the trip's shape whose line lies within
    ``radius_m * mrad`` degrees (planar, inclusive).  ``dist_meters`` is the
    ceiling of the ellipsoidal distance to the edge; the least wins, ties by
    smaller edge_seq_num.

    Plan: a grid equi-join on (shape, cell) replaces the distance test's nested
    loop.  Segments are registered with a pad of r * m2lat / m2lon, since the
    segment nearest in metres can lie farther than r in degrees.  A cell's edges are
    one row, so the left join keeps one row per ping and the nearest edge is chosen
    within it: a task holds no candidates of other pings, and none are shuffled.
    """
    r = radius_m * conversion.mrad
    pad = r * conversion.m2lat / conversion.m2lon
    cell = 2 * pad
    t = trips.select("scheduled_trip_id", F.col("shape_id").alias("trip_shape_id"), "route_id")
    ping_cols = ["run_id", *RUN_KEY, "datetime", "deviation", "trip_shape_id", "route_id"]
    kx, ky = geo.metres_per_degree(F.col("lat"))
    p = (pings.join(t, "scheduled_trip_id")
         .select(*ping_cols, "lon", "lat", F.floor(F.col("lon") / cell).alias("pcx"),
                 F.floor(F.col("lat") / cell).alias("pcy")))
    near = edges_by_cell(edges, pad, cell)
    j = p.join(near, (p["trip_shape_id"] == near["shape_id"]) & (p["pcx"] == near["cx"])
               & (p["pcy"] == near["cy"]), "left").select(*ping_cols, "lon", "lat", kx.alias("kx"), ky.alias("ky"), "near")

    # Point-to-segment distances, planar in degrees and in metres (coordinates scaled
    # at the ping), built in steps so each intermediate value is computed once.
    def least_distance(lines: F.Column, *scale: str) -> F.Column:
        scaled = (lambda v, axis: v * F.col(scale[axis])) if scale else (lambda v, axis: v)
        placed = F.transform(lines, lambda s: F.struct(
            scaled(s["dx"], 0).alias("dx"), scaled(s["dy"], 1).alias("dy"),
            scaled(F.col("lon") - s["ax"], 0).alias("ex"), scaled(F.col("lat") - s["ay"], 1).alias("ey")))
        measured = F.transform(placed, lambda s: F.struct(
            s.alias("s"), (s["dx"] * s["dx"] + s["dy"] * s["dy"]).alias("l2"), (s["ex"] * s["dx"] + s["ey"] * s["dy"]).alias("dot")))
        nearest = F.transform(measured, lambda m: F.struct(m["s"].alias("s"), F.when(
            m["l2"] > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), m["dot"] / m["l2"]))).otherwise(0.0).alias("t")))
        return F.array_min(F.transform(nearest, lambda n: F.hypot(
            n["s"]["ex"] - n["t"] * n["s"]["dx"], n["s"]["ey"] - n["t"] * n["s"]["dy"])))

    def candidate(edge: F.Column) -> F.Column:
        # Rounding to a micrometre first keeps float noise from lifting an exact 0 m
        # (a ping on a vertex shared by two edges) to 1 m on one edge only.
        dist = F.ceil(F.round(least_distance(edge["lines"], "kx", "ky"), 6))
        return F.when(least_distance(edge["lines"]) <= F.lit(r), _pack(dist, edge["edge_seq_num"]))

    best = j.select(*ping_cols, F.array_min(F.transform("near", candidate)).alias("_best"))
    return best.select(*ping_cols, _unpack_edge(F.col("_best")).alias("edge_seq_num"),
                       _unpack_dist(F.col("_best")).alias("dist_meters"))


def _with_edge_attrs(rows: DataFrame, edges: DataFrame, how: str = "left") -> DataFrame:
    attrs = edges.select(*[F.col(c).alias(f"_e_{c}") for c in EDGE_ATTRS])
    return rows.join(attrs, (rows["trip_shape_id"] == attrs["_e_shape_id"])
                     & (rows["edge_seq_num"] == attrs["_e_edge_seq_num"]), how)


def _matched_columns(extra: list[str]) -> list:
    return (["run_id", *RUN_KEY, "datetime", "deviation"]
            + [F.col(f"_e_{c}").alias(c) for c in EDGE_ATTRS]
            + ["dist_meters", "interp", *extra])


def snap_pings(pings: DataFrame, trips: DataFrame, edges: DataFrame, radius_m: float = 50.0,
               conversion: geo.DegreeConversion = CONVERSION, keep_trip: bool = False) -> DataFrame:
    """Every ping of a known trip with its nearest edge's attributes (interp = 0).

    A ping without candidates keeps a row with NULL edge columns.
    """
    near = nearest_edges(pings, trips, edges, radius_m, conversion).withColumn("interp", F.lit(0))
    extra = ["trip_shape_id", "route_id"] if keep_trip else []
    return _with_edge_attrs(near, edges).select(*_matched_columns(extra))


def snapped_and_filled(pings: DataFrame, trips: DataFrame, edges: DataFrame, radius_m: float = 50.0,
                       conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Snapped rows plus the edges each run skipped, from one pass over each run.

    Per run, ordered by time, a ping on edge e followed by a ping on edge f > e + 1
    also emits every edge strictly between, stamped with the earlier ping's time
    and deviation (interp = 1, dist_meters NULL).  Nothing is filled when either
    ping is unmatched or the bus moves back.  One window per run feeds both kinds
    of row, so the snapped rows are computed once.
    """
    w = Window.partitionBy(*RUN_KEY).orderBy("datetime")
    near = (nearest_edges(pings, trips, edges, radius_m, conversion)
            .withColumn("_next", F.lead("edge_seq_num").over(w)))
    nxt = F.col("_next")
    e = F.col("edge_seq_num")
    gap = F.when(e.isNotNull() & nxt.isNotNull() & (nxt > e + 1), F.sequence(e + 1, nxt - 1))
    own = F.array(F.struct(e.alias("e"), F.lit(0).alias("i"), F.col("dist_meters").alias("d")))
    filled = F.transform(F.coalesce(gap, F.array().cast("array<bigint>")),
                         lambda x: F.struct(x.alias("e"), F.lit(1).alias("i"), F.lit(None).cast("double").alias("d")))
    rows = (near.select("run_id", *RUN_KEY, "datetime", "deviation", "trip_shape_id", "route_id",
                        F.explode(F.concat(own, filled)).alias("_r"))
            .select("run_id", *RUN_KEY, "datetime", "deviation", "trip_shape_id", "route_id",
                    F.col("_r.e").alias("edge_seq_num"), F.col("_r.i").alias("interp"),
                    F.col("_r.d").alias("dist_meters")))
    joined = _with_edge_attrs(rows, edges)
    # A filled edge number that the shape lacks gives no row.
    return (joined.where((F.col("interp") == 0) | F.col("_e_edge_seq_num").isNotNull())
            .select(*_matched_columns(["trip_shape_id", "route_id"])))


def fill_edge_gaps(pings: DataFrame, trips: DataFrame, edges: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Only the filled rows: edges a run must have driven between two snapped pings."""
    return (snapped_and_filled(pings, trips, edges, radius_m).where(F.col("interp") == 1)
            .drop("trip_shape_id", "route_id"))


def add_trip_progress(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add trip_dist_pct and trip_dist_once: distance along the trip's shape so far.

    trip_dist_pct sums edge length over the run's rows up to this row's time
    (rows sharing a time share the total), as a fraction of the shape's length;
    trip_dist_once counts each edge once.  Both windows are per run; the first one
    comes before that per edge, which then finds each run's rows together.
    """
    L = lengths.select(F.col("shape_id").alias("trip_shape_id"), F.col("length_km").alias("_shape_km"))
    j = rows.join(L, "trip_shape_id", "left")
    upto = Window.partitionBy(*RUN_KEY).orderBy("datetime").rangeBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    first_seen = F.min("datetime").over(Window.partitionBy(*RUN_KEY, "edge_seq_num"))
    once = F.when(F.col("edge_seq_num").isNotNull() & (F.col("datetime") == first_seen), F.col("length"))
    ok = F.col("_shape_km") > 0
    return (j.withColumn("trip_dist_pct", F.when(ok, F.sum("length").over(upto) / F.col("_shape_km")))
            .withColumn("_once_len", once)
            .withColumn("trip_dist_once", F.when(ok, F.sum("_once_len").over(upto) / F.col("_shape_km")))
            .drop("_once_len", "_shape_km"))


def match_runs(pings: DataFrame, trips: DataFrame, edges: DataFrame, lengths: DataFrame,
               radius_m: float = 50.0) -> DataFrame:
    """Snapped plus filled rows of every run, with route_id and trip progress.

    One lazy plan over all runs; the matcher never loops over shapes, routes or
    runs on the driver.  Matching any grouping of runs gives the same rows.
    """
    rows = snapped_and_filled(pings, trips, edges, radius_m)
    return add_trip_progress(rows, lengths).select(*MATCHED_COLUMNS, "route_id", "trip_dist_pct",
                                                   "trip_dist_once")


def already_matched_runs(pings: DataFrame, trips: DataFrame, cut) -> DataFrame:
    """Runs that matching over pings before ``cut`` would already have given rows."""
    known = trips.select("scheduled_trip_id")
    return (pings.where(F.col("datetime") < F.lit(cut).cast("timestamp_ntz"))
            .join(known, "scheduled_trip_id", "left_semi").select(*RUN_KEY).distinct())


def pending_runs(pings: DataFrame, trips: DataFrame, start, end, route_id: str | None = "80",
                 cut=None) -> DataFrame:
    """Runs with a ping in [start, end] that are not matched yet, with their trip's shape.

    ``route_id`` None keeps every route.  A run counts as matched when it has a
    ping before ``cut`` (default ``start``) and its trip is known.
    """
    cut = start if cut is None else cut
    t = trips.select("scheduled_trip_id", "route_id", "shape_id")
    if route_id is not None:
        t = t.where(F.col("route_id") == route_id)
    in_slice = (pings.where(F.col("datetime").between(F.lit(start).cast("timestamp_ntz"),
                                                      F.lit(end).cast("timestamp_ntz")))
                .select(*RUN_KEY).distinct())
    runs = in_slice.join(t, "scheduled_trip_id")
    done = already_matched_runs(pings, trips, cut)
    return runs.join(done, RUN_KEY, "left_anti").select(*RUN_KEY, "shape_id")


def pending_shapes(pings: DataFrame, trips: DataFrame, lengths: DataFrame, start, end, cut=None) -> DataFrame:
    """Shapes with runs still to match, most pending runs first."""
    runs = pending_runs(pings, trips, start, end, route_id=None, cut=cut)
    per_shape = runs.where(F.col("shape_id").isNotNull()).groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("n_runs"))
    return (per_shape.join(lengths, "shape_id", "left")
            .select("shape_id", "n_runs", "length_km")
            .orderBy(F.col("n_runs").desc(), "shape_id"))


def shape_traffic(pings: DataFrame, trips: DataFrame, shapes: DataFrame, start=None, end=None) -> DataFrame:
    """Observed trips and pings per planned shape, busiest first.

    Pings are counted per trip before the join, so only one row per trip meets the
    trips table.
    """
    p = pings
    if start is not None:
        p = p.where(F.col("datetime") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        p = p.where(F.col("datetime") <= F.lit(end).cast("timestamp_ntz"))
    per_trip = p.groupBy("scheduled_trip_id").agg(F.count(F.lit(1)).alias("_n"))
    planned = shapes.select("shape_id").distinct()
    return (per_trip.join(trips.select("scheduled_trip_id", "shape_id"), "scheduled_trip_id")
            .join(planned, "shape_id", "left_semi")
            .groupBy("shape_id").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("_n").alias("n_pings"))
            .orderBy(F.col("n_trips").desc(), F.col("n_pings").desc(), "shape_id"))


def matched_shape_trips(pings: DataFrame, trips: DataFrame, decoded: DataFrame, lengths: DataFrame,
                        start=None, end=None) -> DataFrame:
    """Observed trips and planned length of each shape the matcher has returned."""
    p = pings
    if start is not None:
        p = p.where(F.col("datetime") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        p = p.where(F.col("datetime") <= F.lit(end).cast("timestamp_ntz"))
    observed = p.select("scheduled_trip_id").distinct()
    matched = decoded.select("shape_id").distinct()
    return (observed.join(trips.select("scheduled_trip_id", "shape_id"), "scheduled_trip_id")
            .join(matched, "shape_id", "left_semi")
            .groupBy("shape_id").agg(F.count(F.lit(1)).alias("n_trips"))
            .join(lengths, "shape_id", "left")
            .select("shape_id", "n_trips", "length_km"))


def snap_quality(snapped: DataFrame) -> DataFrame:
    """Per trip shape: pings, unmatched pings and snap distances."""
    return (snapped.groupBy(F.col("trip_shape_id").alias("shape_id"))
            .agg(F.count(F.lit(1)).alias("n_pings"),
                 F.count_if(F.col("edge_seq_num").isNull()).alias("n_unmatched"),
                 F.avg("dist_meters").alias("mean_dist_m"),
                 F.max("dist_meters").alias("max_dist_m")))


def run_edge_coverage(matched: DataFrame, trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Share of its shape's edges that each matched run covers."""
    seen = matched.groupBy(*RUN_KEY).agg(F.count_distinct("edge_seq_num").alias("n_seen"))
    per_shape = edges.groupBy("shape_id").agg(F.count(F.lit(1)).alias("n_shape_edges"))
    t = trips.select("scheduled_trip_id", "shape_id")
    return (seen.join(t, "scheduled_trip_id").join(per_shape, "shape_id", "left")
            .select(*RUN_KEY, "shape_id",
                    F.coalesce("n_shape_edges", F.lit(0).cast("long")).alias("n_shape_edges"), "n_seen",
                    F.when(F.col("n_shape_edges") > 0, F.col("n_seen") / F.col("n_shape_edges"))
                    .alias("coverage")))
