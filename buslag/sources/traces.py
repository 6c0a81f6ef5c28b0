"""Stored map-matcher responses: pick one response per shape, then parse its
edges, per-point details and encoded geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions.polyline import polyline_deltas

EDGE_FIELDS = ("names array<string>, way_id bigint, sign string, begin_heading double, "
               "end_heading double, begin_shape_index bigint, end_shape_index bigint, "
               "weighted_grade double, id bigint, speed int, length double, road_class string")
POINT_FIELDS = ("lon double, lat double, type string, edge_index bigint, "
                "distance_along_edge double, distance_from_trace_point double")
RESPONSE_SCHEMA = (f"shape string, edges array<struct<{EDGE_FIELDS}>>, "
                   f"matched_points array<struct<{POINT_FIELDS}>>")

EDGE_COLUMNS = ["shape_id", "edge_seq_num", "names", "way_id", "sign", "begin_heading", "end_heading",
                "begin_shape_index", "end_shape_index", "weighted_grade", "id", "speed", "length",
                "road_class"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every response with its parsed body and whether it holds an edges array."""
    parsed = responses.select("shape_id", "requested_at", "body",
                              F.from_json("body", RESPONSE_SCHEMA).alias("r"))
    # A body holds an edges array when its JSON object has that key bound to an array.
    edges_text = F.get_json_object("body", "$.edges")
    is_array = F.from_json(edges_text, "array<string>").isNotNull()
    return parsed.withColumn("has_edges", F.coalesce(is_array & F.col("r.edges").isNotNull(), F.lit(False)))


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per shape, the latest response whose body holds an edges array.

    Copies of one request are identical, so ties on requested_at are harmless.
    """
    ok = parse_responses(responses).where("has_edges")
    latest = ok.groupBy("shape_id").agg(F.max_by(F.struct("requested_at", "r"), "requested_at").alias("c"))
    return latest.select("shape_id", F.col("c.requested_at").alias("requested_at"), F.col("c.r").alias("r"))


def trace_edges_parse(responses: DataFrame) -> DataFrame:
    """One row per edge of each shape's chosen response, numbered from 0.

    names joins the names array with ' / '; when no edge of a response has names
    every edge gets ''.
    """
    chosen = chosen_responses(responses).withColumn(
        "_any_names", F.exists("r.edges", lambda e: e["names"].isNotNull()))
    e = chosen.select("shape_id", "_any_names", F.posexplode("r.edges").alias("edge_seq_num", "e"))
    names = F.when(~F.col("_any_names"), F.lit("")).otherwise(F.array_join("e.names", " / "))
    return e.select(
        "shape_id", F.col("edge_seq_num").cast("long").alias("edge_seq_num"), names.alias("names"),
        *[F.col(f"e.{c}").alias(c) for c in EDGE_COLUMNS[3:]])


def trace_points_parse(responses: DataFrame) -> DataFrame:
    """Per-point match details of each shape's chosen response, numbered from 0."""
    chosen = chosen_responses(responses).where(F.col("r.matched_points").isNotNull())
    p = chosen.select("shape_id", F.posexplode("r.matched_points").alias("shape_pt_sequence", "p"))
    return p.select("shape_id", F.col("shape_pt_sequence").cast("int"),
                    "p.lon", "p.lat", "p.distance_along_edge", "p.distance_from_trace_point",
                    "p.type", "p.edge_index")


def trace_shape_decode(responses: DataFrame, precision: int = 6) -> DataFrame:
    """Decoded points of each chosen response's encoded shape, numbered from 0.

    Deltas alternate latitude and longitude; a running sum per shape restores the
    coordinates.  The window covers one shape's points only.
    """
    chosen = chosen_responses(responses).where(F.col("r.shape").isNotNull())
    d = chosen.select("shape_id", F.posexplode(polyline_deltas(F.col("r.shape"))).alias("pos", "delta"))
    w = Window.partitionBy("shape_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scale = float(10 ** precision)
    sums = d.select(
        "shape_id", "pos",
        F.sum(F.when(F.col("pos") % 2 == 0, F.col("delta")).otherwise(F.lit(0))).over(w).alias("_lat"),
        F.sum(F.when(F.col("pos") % 2 == 1, F.col("delta")).otherwise(F.lit(0))).over(w).alias("_lon"))
    return sums.where(F.col("pos") % 2 == 1).select(
        "shape_id", (F.col("pos") / 2).cast("long").alias("shape_seq_num"),
        (F.col("_lon") / scale).alias("lon"), (F.col("_lat") / scale).alias("lat"))


def decoded_lines(points: DataFrame) -> DataFrame:
    """One ordered line per shape from decoded points (bounded by one shape's size)."""
    return (points.groupBy("shape_id")
            .agg(F.array_sort(F.collect_list(F.struct("shape_seq_num", "lon", "lat"))).alias("_pts"))
            .select("shape_id", F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"),
                                                                       p["lat"].alias("lat"))).alias("line")))


def shape_match_import(responses: DataFrame) -> DataFrame:
    """Edges with their own line: the decoded shape points from begin to end index.

    Points are numbered 0..n-1 without gaps, so an edge's points are one slice of
    its shape's line; edges without indexes or whose range holds no point are dropped.
    """
    edges = trace_edges_parse(responses)
    lines = decoded_lines(trace_shape_decode(responses))
    j = edges.join(lines, "shape_id")
    n = F.size("line")
    lo = F.greatest(F.col("begin_shape_index"), F.lit(0))
    hi = F.least(F.col("end_shape_index"), (n - 1).cast("long"))
    geom = F.slice("line", (lo + 1).cast("int"), (hi - lo + 1).cast("int"))
    indexed = F.col("begin_shape_index").isNotNull() & F.col("end_shape_index").isNotNull()
    return (j.where(indexed & (lo <= hi)).withColumn("the_geom", geom).select(*EDGE_COLUMNS, "the_geom"))


def match_coverage_audit(shapes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per shape, whether the stored responses give usable edges."""
    parsed = parse_responses(responses)
    per_shape = parsed.groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(~F.col("has_edges")).alias("n_failed"),
        F.max(F.col("has_edges")).alias("has_edges"))
    chosen = chosen_responses(responses).select(
        "shape_id",
        F.col("r.matched_points").isNotNull().alias("_has_points"),
        F.size("r.edges").cast("long").alias("_n_edges"))
    planned = shapes.select("shape_id").distinct().withColumn("in_shapes", F.lit(True))
    return (planned.join(per_shape, "shape_id", "full").join(chosen, "shape_id", "left")
            .select("shape_id",
                    F.coalesce("in_shapes", F.lit(False)).alias("in_shapes"),
                    F.coalesce("n_responses", F.lit(0).cast("long")).alias("n_responses"),
                    F.coalesce("n_failed", F.lit(0).cast("long")).alias("n_failed"),
                    F.coalesce("has_edges", F.lit(False)).alias("has_edges"),
                    F.coalesce("_has_points", F.lit(False)).alias("has_points"),
                    F.coalesce("_n_edges", F.lit(0).cast("long")).alias("n_edges")))
