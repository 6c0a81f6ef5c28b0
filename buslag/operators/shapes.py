"""Planned route shapes: ordered lines, lengths, stop removal, simplification and
chunking into matcher requests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buslag.functions import geo

CONVERSION = geo.degree_conversion()


def shape_points(shapes: DataFrame) -> DataFrame:
    """Distinct (shape_id, shape_pt_sequence) points with double coordinates.

    Copies of a point are identical; the smallest coordinates win if they ever differ.
    """
    return (shapes.groupBy("shape_id", "shape_pt_sequence")
            .agg(F.min(F.struct(F.col("shape_pt_lon").cast("double").alias("lon"),
                                F.col("shape_pt_lat").cast("double").alias("lat"))).alias("p")))


def lines_from_points(points: DataFrame, seq: str = "shape_pt_sequence", point: str = "p") -> DataFrame:
    """One ordered line per shape; a line holds one shape, so the group is bounded."""
    return (points.groupBy("shape_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(point).alias("p")))).alias("_l"))
            .select("shape_id", F.transform("_l", lambda x: x["p"]).alias("the_geom"))
            .withColumn("n_points", F.size("the_geom").cast("int")))


def shape_lines(shapes: DataFrame) -> DataFrame:
    """One line per shape ordered by shape_pt_sequence; repeated points count once."""
    return lines_from_points(shape_points(shapes))


def shape_lengths(lines: DataFrame) -> DataFrame:
    """Length of each shape in km on the WGS84 ellipsoid (0 for one point)."""
    return lines.select("shape_id", (geo.line_length_m(F.col("the_geom")) / 1000.0).alias("length_km"))


def shapes_without_stops(shapes: DataFrame, stops: DataFrame, radius_m: float = 10.0,
                         conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Shape points with no stop within ``radius_m * mrad`` degrees (planar, inclusive).

    Spatial anti join on a grid: cells are as wide as the radius, each stop is
    copied into the 3x3 block of cells around its own, and each shape point looks
    up its own cell only.  Stops of every route and system count.
    """
    r = radius_m * conversion.mrad
    pts = (shapes.dropDuplicates(["shape_id", "shape_pt_sequence"])
           .withColumn("_x", F.col("shape_pt_lon").cast("double"))
           .withColumn("_y", F.col("shape_pt_lat").cast("double"))
           .withColumn("_cx", F.floor(F.col("_x") / r)).withColumn("_cy", F.floor(F.col("_y") / r)))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    s = (stops.where(F.col("stop_lon").isNotNull() & F.col("stop_lat").isNotNull())
         .select(F.col("stop_lon").cast("double").alias("_sx"), F.col("stop_lat").cast("double").alias("_sy"))
         .withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
         .select("_sx", "_sy", (F.floor(F.col("_sx") / r) + F.col("_dx")).alias("_scx"),
                 (F.floor(F.col("_sy") / r) + F.col("_dy")).alias("_scy")))
    near = ((pts["_cx"] == s["_scx"]) & (pts["_cy"] == s["_scy"])
            & (F.pow(pts["_x"] - s["_sx"], 2) + F.pow(pts["_y"] - s["_sy"], 2) <= F.lit(r * r)))
    return pts.join(s, near, "left_anti").select("shape_id", "shape_pt_sequence", "shape_pt_lon", "shape_pt_lat")


def _douglas_peucker(xs: np.ndarray, ys: np.ndarray, tol: float) -> list[int]:
    """Indexes kept by Douglas-Peucker with segment distance; both ends always kept."""
    n = len(xs)
    if n <= 2:
        return list(range(n))
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        ax, ay, bx, by = xs[a], ys[a], xs[b], ys[b]
        px, py = xs[a + 1:b], ys[a + 1:b]
        dx, dy = bx - ax, by - ay
        len2 = dx * dx + dy * dy
        if len2 > 0:
            t = np.clip(((px - ax) * dx + (py - ay) * dy) / len2, 0.0, 1.0)
        else:
            t = np.zeros_like(px)
        d = np.hypot(px - (ax + t * dx), py - (ay + t * dy))
        i = int(np.argmax(d))
        if d[i] > tol:
            k = a + 1 + i
            keep[k] = True
            stack.append((a, k))
            stack.append((k, b))
    return np.flatnonzero(keep).tolist()


def _simplify_udf(tol: float):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def kept_indexes(lons: pd.Series, lats: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _douglas_peucker(np.asarray(x, dtype=float),
                                                                  np.asarray(y, dtype=float), tol)
                          for x, y in zip(lons, lats)])
    return kept_indexes


def simplify_line(line: F.Column, tol: float) -> F.Column:
    """Douglas-Peucker simplification of a line column in planar degrees.

    Only the index search runs in Python, on Arrow batches of whole lines; the
    kept points are gathered back with native array functions.
    """
    idx = _simplify_udf(tol)(F.transform(line, lambda p: p["lon"]), F.transform(line, lambda p: p["lat"]))
    return F.transform(idx, lambda i: F.element_at(line, i + 1))


def shape_simplify(lines: DataFrame, tolerance_m: float = 15.0,
                   conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Simplify each shape line with tolerance ``tolerance_m * mrad`` degrees."""
    tol = tolerance_m * conversion.mrad
    return (lines.select("shape_id", simplify_line(F.col("the_geom"), tol).alias("the_geom_simple"))
            .withColumn("n_points", F.size("the_geom_simple").cast("int")))


def prepared_lines(kept: DataFrame, tolerance_m: float = 15.0,
                   conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Lines of kept shape points with their simplified form."""
    pts = kept.select("shape_id", "shape_pt_sequence",
                      F.struct(F.col("shape_pt_lon").cast("double").alias("lon"),
                               F.col("shape_pt_lat").cast("double").alias("lat")).alias("p"))
    lines = lines_from_points(pts)
    tol = tolerance_m * conversion.mrad
    return lines.select("shape_id", "the_geom", simplify_line(F.col("the_geom"), tol).alias("the_geom_simple"),
                        "n_points")


def shape_prep(shapes: DataFrame, stops: DataFrame, conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Stop-free shape lines and their simplified form, as sent to the matcher."""
    return prepared_lines(shapes_without_stops(shapes, stops, conversion=conversion), conversion=conversion)


def shape_chunks(lines: DataFrame, size: int = 90) -> DataFrame:
    """Cut lines into request-sized chunks overlapping by one point.

    Chunk 0 holds points 1..size; chunk k > 0 starts with the last point of chunk
    k-1 and adds up to ``size`` more.
    """
    n = F.size("the_geom")
    n_chunks = F.when(n <= size, F.lit(1)).otherwise(F.lit(1) + F.ceil((n - size) / F.lit(size)).cast("int"))
    c = lines.where(n > 0).select("shape_id", "the_geom",
                                  F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_num"))
    start = F.when(F.col("chunk_num") == 0, F.lit(1)).otherwise(F.col("chunk_num") * size)
    length = F.when(F.col("chunk_num") == 0, F.lit(size)).otherwise(F.lit(size + 1))
    return (c.select("shape_id", F.col("chunk_num").cast("int"), F.slice("the_geom", start, length).alias("the_geom"))
            .withColumn("n_points", F.size("the_geom").cast("int")))


def matcher_requests(chunks: DataFrame) -> DataFrame:
    """Coordinate payloads of each chunk: 'lon,lat;...' text and a JSON point list."""
    coords = F.array_join(F.transform("the_geom", lambda p: F.format_string("%.6f,%.6f", p["lon"], p["lat"])), ";")
    pts = F.to_json(F.transform("the_geom", lambda p: F.struct(F.round(p["lon"], 6).alias("lon"),
                                                               F.round(p["lat"], 6).alias("lat"))))
    return chunks.select("shape_id", "chunk_num", coords.alias("coords"), pts.alias("points_json"))
