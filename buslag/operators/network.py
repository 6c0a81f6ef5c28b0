"""Road network: vertices, segments, and tying matched edges to road spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions import geo

SPAN_TOLERANCE_DEG = 0.0001


def road_points(roads: DataFrame) -> DataFrame:
    """One row per road vertex, numbered by part (line_num) and position (point_num)."""
    parts = roads.select("way_id", F.posexplode("the_geom").alias("line_num", "line"))
    pts = parts.select("way_id", "line_num", F.posexplode("line").alias("point_num", "p"))
    return pts.select("way_id", F.col("line_num").cast("int"), F.col("point_num").cast("int"),
                      F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))


def road_segments(roads: DataFrame) -> DataFrame:
    """One row per vertex with the two-point line to the next vertex of the same part.

    The last vertex of each part keeps a row with a NULL line.  Computed from the
    road geometry row by row, so it needs no shuffle.
    """
    parts = roads.select("way_id", F.posexplode("the_geom").alias("line_num", "line"))
    n = F.size("line")
    segs = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(i.alias("point_num"),
                           F.when(i < n - 1, F.array(F.col("line")[i], F.col("line")[i + 1])).alias("the_geom")))
    return (parts.where(n > 0)
            .select("way_id", F.col("line_num").cast("int").alias("line_num"), F.inline(segs))
            .select("way_id", "line_num", F.col("point_num").cast("int"), "the_geom"))


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """First and last vertex of every matched edge."""
    g = F.col("the_geom")
    return edges.select("shape_id", "edge_seq_num", "way_id",
                        F.try_element_at(g, F.lit(1))["lon"].alias("start_lon"),
                        F.try_element_at(g, F.lit(1))["lat"].alias("start_lat"),
                        F.try_element_at(g, F.lit(-1))["lon"].alias("end_lon"),
                        F.try_element_at(g, F.lit(-1))["lat"].alias("end_lat"))


def edge_spans(endpoints: DataFrame, points: DataFrame, tol: float = SPAN_TOLERANCE_DEG) -> DataFrame:
    """Tie each edge end to the nearest vertex of its own way.

    Each end is resolved on its own: candidates lie within ``tol`` degrees in both
    coordinates, the least |dlon| + |dlat| wins, ties by line_num then point_num.
    An end without candidates gets NULLs.  One equi-join on way_id feeds both ends.
    """
    v = points.select("way_id", F.col("lon").alias("_vlon"), F.col("lat").alias("_vlat"),
                      F.col("line_num").alias("_vline"), F.col("point_num").alias("_vpt"))
    j = endpoints.join(v, "way_id", "left")

    def candidate(lon: str, lat: str):
        dlon = F.abs(F.col(lon) - F.col("_vlon"))
        dlat = F.abs(F.col(lat) - F.col("_vlat"))
        return F.when((dlon < tol) & (dlat < tol),
                      F.struct((dlon + dlat).alias("d"), F.col("_vline").alias("line_num"),
                               F.col("_vpt").alias("point_num"), F.col("_vlon").alias("lon"),
                               F.col("_vlat").alias("lat")))

    best = (j.groupBy("shape_id", "edge_seq_num", "way_id")
            .agg(F.min(candidate("start_lon", "start_lat")).alias("s"),
                 F.min(candidate("end_lon", "end_lat")).alias("e")))
    return best.select("shape_id", "edge_seq_num", "way_id",
                       F.col("s.lon").alias("start_lon"), F.col("s.lat").alias("start_lat"),
                       F.col("s.line_num").alias("start_line_num"), F.col("s.point_num").alias("start_point_num"),
                       F.col("e.lon").alias("end_lon"), F.col("e.lat").alias("end_lat"),
                       F.col("e.line_num").alias("end_line_num"), F.col("e.point_num").alias("end_point_num"))


EDGE_TABLE_COLUMNS = ["shape_id", "edge_seq_num", "way_id", "names", "begin_heading", "end_heading",
                      "weighted_grade", "speed", "road_class", "length", "the_geom",
                      "start_point_num", "end_point_num"]


def edge_span_build(edges: DataFrame, spans: DataFrame) -> DataFrame:
    """The matched edge table used by ping matching: attributes, line and span numbers."""
    s = spans.select("shape_id", "edge_seq_num", "way_id", "start_point_num", "end_point_num")
    return edges.join(s, ["shape_id", "edge_seq_num", "way_id"], "left").select(*EDGE_TABLE_COLUMNS)


def bus_layer(roads: DataFrame, edges: DataFrame) -> DataFrame:
    """Roads used by at least one matched bus shape."""
    return roads.join(edges.select("way_id").where(F.col("way_id").isNotNull()), "way_id", "left_semi")


def road_distance_deg(lon: float, lat: float):
    """Least planar distance in degrees from a fixed point to a road's parts."""
    px, py = F.lit(float(lon)), F.lit(float(lat))
    per_part = F.transform(F.col("the_geom"), lambda line: geo.line_planar_distance(px, py, line))
    return F.array_min(per_part)


def nearest_roads(layer: DataFrame, centre: tuple[float, float] = (-77.036432, 38.907279),
                  k: int = 9000) -> DataFrame:
    """The k layer roads nearest the centre, ranked by distance then way_id.

    The limit is the feature: a top-k sort keeps k rows per task before the merge,
    and only those k rows are numbered.
    """
    d = layer.withColumn("distance_deg", road_distance_deg(*centre))
    top = d.orderBy("distance_deg", "way_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy("distance_deg", "way_id")).cast("int").alias("rank"),
                      "way_id", "name", "type", "z_order", "distance_deg", "the_geom")


def span_line(roads: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``the_geom``: a span's vertices from start to end point, reversed spans kept.

    The vertices come from the lowest part of the way that holds both numbers, so
    each span needs one row of its way and array slicing only.
    """
    lo = F.least("start_point_num", "end_point_num")
    hi = F.greatest("start_point_num", "end_point_num")
    part = F.try_element_at(F.filter(F.col("_road_geom"), lambda line: F.size(line) > hi), F.lit(1))
    piece = F.slice(part, lo + 1, hi - lo + 1)
    geom = F.when(F.col("start_point_num") <= F.col("end_point_num"), piece).otherwise(F.reverse(piece))
    r = roads.select("way_id", F.col("the_geom").alias("_road_geom"))
    return spans.join(r, "way_id", "left").withColumn("the_geom", geom).drop("_road_geom")
