"""Offline map matching of planned shapes onto the road network.

A hidden Markov model in the manner of Newson and Krumm, "Hidden Markov Map
Matching Through Noise and Sparseness" (2009): the hidden states of a shape point
are the road segments near it; a state is likelier the closer the point lies to it
(Gaussian in metres), and a step between states is likelier the closer the
distance along the roads is to the straight distance between the points
(exponential).  Distances along the roads are bounded shortest paths over the road
graph, so the result is a connected path: neighbouring edges meet in a vertex.

Spark finds the roads along each shape with a grid equi-join.  One task then solves
one shape, whose corridor of roads is a small, bounded group.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.functions import geo
from buslag.operators.network import road_segments

CONVERSION = geo.degree_conversion()
SPACING_M = 50.0  # of the places along a shape around which roads are looked up

POINT_DDL = "struct<idx:int, lon:double, lat:double, distance_along_edge:double, distance_from_trace_point:double>"
EDGE_COLUMNS = ["shape_id", "edge_seq_num", "way_id", "begin_heading", "end_heading", "begin_shape_index", "end_shape_index", "length",
                "the_geom", "matched_points"]
EDGE_DDL = ("shape_id string, edge_seq_num long, way_id long, begin_heading double, end_heading double, begin_shape_index int, "
            f"end_shape_index int, length double, the_geom array<struct<lon:double, lat:double>>, matched_points array<{POINT_DDL}>")


def road_segment_table(roads: DataFrame) -> DataFrame:
    """Road segments with their two ends."""
    seg = road_segments(roads).where(F.col("the_geom").isNotNull())
    end = lambda i, c: F.col("the_geom")[i][c]
    return seg.select("way_id", "line_num", "point_num", end(0, "lon").alias("x0"), end(0, "lat").alias("y0"),
                      end(1, "lon").alias("x1"), end(1, "lat").alias("y1"))


def places_along(lines: DataFrame, spacing_m: float = SPACING_M) -> DataFrame:
    """Places at most ``spacing_m`` apart along each shape's line."""
    s = F.explode(geo.line_segments(F.col("the_geom")))
    segs = lines.select("shape_id", s.alias("s")).select("shape_id", "s.*")
    ends = [F.struct(F.col(f"{e}x").alias("lon"), F.col(f"{e}y").alias("lat")) for e in "ab"]
    parts = F.greatest(F.ceil(geo.pair_distance_m(*ends) / spacing_m).cast("int"), F.lit(1))
    steps = segs.withColumn("n", parts).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n"))))
    share = F.col("k") / F.col("n")
    return steps.select("shape_id", (F.col("ax") + share * (F.col("bx") - F.col("ax"))).alias("lon"),
                        (F.col("ay") + share * (F.col("by") - F.col("ay"))).alias("lat"))


def corridors(places: DataFrame, segments: DataFrame, reach_m: float, conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """The road segments that pass each shape's places within about ``reach_m`` metres (grid equi-join)."""
    cell = reach_m / conversion.m2lon
    reach = lambda a, b: F.sequence(F.floor(F.least(a, b) / cell) - 1, F.floor(F.greatest(a, b) / cell) + 1)
    near = segments.withColumn("cx", F.explode(reach("x0", "x1"))).withColumn("cy", F.explode(reach("y0", "y1")))
    cells = places.select("shape_id", F.floor(F.col("lon") / cell).alias("cx"), F.floor(F.col("lat") / cell).alias("cy")).distinct()
    return cells.join(near, ["cx", "cy"]).select("shape_id", *segments.columns).distinct()


class RoadGraph:
    """The roads of one corridor in metres around its middle."""

    def __init__(self, segs: pd.DataFrame):
        self.segs = segs = segs.sort_values(["way_id", "line_num", "point_num"]).reset_index(drop=True)
        self.ky = geo.WGS84_A * math.pi / 180
        self.kx = self.ky * math.cos(math.radians(float(segs.y0.mean())))
        self.a, self.b = (np.column_stack([segs[f"x{k}"] * self.kx, segs[f"y{k}"] * self.ky]) for k in (0, 1))
        self.length = np.hypot(*(self.b - self.a).T)
        self.position = {}
        ids = lambda x, y: [self.position.setdefault((round(p, 7), round(q, 7)), len(self.position)) for p, q in zip(x, y)]
        self.ends = list(zip(ids(segs.x0, segs.y0), ids(segs.x1, segs.y1)))
        self.roads = defaultdict(list)
        for k, (u, v) in enumerate(self.ends):
            self.roads[u].append((v, k))
            self.roads[v].append((u, k))

    def near(self, lon: float, lat: float, radius_m: float) -> list[tuple[int, float, float]]:
        """Segments within ``radius_m``: number, share of the segment up to the nearest point, distance."""
        d, e = self.b - self.a, np.array([lon * self.kx, lat * self.ky]) - self.a
        share = np.clip((d * e).sum(1) / np.maximum((d * d).sum(1), 1e-9), 0, 1)
        off = np.hypot(*(e - share[:, None] * d).T)
        return [(k, float(share[k]), float(off[k])) for k in np.flatnonzero(off <= radius_m).tolist()]

    def paths(self, start: int, limit_m: float) -> dict[int, tuple[float, int, int]]:
        """Vertices within ``limit_m`` of ``start`` along the roads: distance, vertex before and segment taken."""
        best, queue, done = {start: (0.0, -1, -1)}, [(0.0, start)], set()
        while queue:
            at, u = heapq.heappop(queue)
            if u in done:
                continue
            done.add(u)
            for v, k in self.roads[u]:
                new = at + self.length[k]
                if new <= limit_m and new < best.get(v, (math.inf,))[0]:
                    best[v] = (new, u, k)
                    heapq.heappush(queue, (new, v))
        return best


def _moves(graph: RoadGraph, a: tuple, b: tuple, paths: dict) -> tuple[float, list[tuple[int, float, float]]]:
    """Shortest way between two places on segments: its length and (segment, from share, to share) pieces."""
    (i, s, _), (j, t, _) = a, b
    found = (abs(t - s) * graph.length[i], None, None) if i == j else (math.inf, None, None)
    for out in (0, 1):
        for into in (0, 1):
            between = paths[graph.ends[i][out]].get(graph.ends[j][into])
            if between:
                length = abs(out - s) * graph.length[i] + between[0] + abs(into - t) * graph.length[j]
                found = min(found, (length, out, into), key=lambda x: x[0])
    length, out, into = found
    if out is None:
        return length, [(i, s, t)] if i == j else []
    pieces, vertex, reached = [(j, float(into), t)], graph.ends[j][into], paths[graph.ends[i][out]]
    while reached[vertex][1] >= 0:
        _, before, k = reached[vertex]
        pieces.append((k, *((0.0, 1.0) if graph.ends[k][0] == before else (1.0, 0.0))))
        vertex = before
    return length, [(i, s, float(out)), *reversed(pieces)]


def _best_path(graph: RoadGraph, points: pd.DataFrame, radius_m: float, sigma_m: float, beta_m: float):
    """The likeliest place of each shape point and the pieces driven between them (Viterbi).

    Points without a road near them are passed over.  Where no road joins two points the
    path breaks: ``pieces`` is None and both sides are matched on their own.
    """
    steps = [(p.idx, p.lon, p.lat, c) for p in points.itertuples() if (c := graph.near(p.lon, p.lat, radius_m))]
    emission = lambda c: np.array([-0.5 * (x[2] / sigma_m) ** 2 for x in c])
    scores, back = emission(steps[0][3]) if steps else None, []
    for (_, lon0, lat0, prev), (_, lon1, lat1, cur) in zip(steps, steps[1:]):
        straight = math.hypot((lon1 - lon0) * graph.kx, (lat1 - lat0) * graph.ky)
        limit = 3 * straight + 4 * radius_m
        paths = {v: graph.paths(v, limit) for v in {v for k, *_ in prev for v in graph.ends[k]}}
        route = np.array([[_moves(graph, a, b, paths)[0] for b in cur] for a in prev])
        total = scores[:, None] - np.abs(route - straight) / beta_m
        if np.isfinite(total).any():
            best = total.argmax(0)
            scores = total[best, np.arange(len(cur))] + emission(cur)
            back.append((best, paths))
        else:
            back.append((np.full(len(cur), scores.argmax()), None))
            scores = scores.max() + emission(cur)
    chosen = [int(scores.argmax())] if steps else []
    for best, _ in reversed(back):
        chosen.append(int(best[chosen[-1]]))
    places = [(idx, lon, lat, c[k]) for (idx, lon, lat, c), k in zip(steps, reversed(chosen))]
    return places, [None if paths is None else _moves(graph, a[3], b[3], paths)[1] for a, b, (_, paths) in zip(places, places[1:], back)]


def _solve(radius_m: float, sigma_m: float, beta_m: float):
    def edges_of(shape_id: str, graph: RoadGraph, places: list, moves: list) -> list[tuple]:
        way = graph.segs[["way_id", "line_num"]].to_records(index=False).tolist()
        xy = lambda k, t: graph.a[k] + t * (graph.b[k] - graph.a[k])
        edges: list[dict] = []

        def drive(k: int, start: float, end: float, joined: bool) -> None:
            """Go along a segment; a new edge begins with another road or after a break."""
            if not joined or not edges or edges[-1]["way"] != way[k]:
                edges.append({"way": way[k], "line": [xy(k, start)], "length": 0.0, "points": []})
            if start != end:
                edges[-1]["line"].append(xy(k, end))
                edges[-1]["length"] += abs(end - start) * graph.length[k]

        def mark(place: tuple) -> None:
            idx, _, _, (k, t, off) = place
            x, y = xy(k, t)
            edges[-1]["points"].append((int(idx), x / graph.kx, y / graph.ky, edges[-1]["length"], off))

        for n, place in enumerate(places):
            pieces = moves[n - 1] if n else None
            if pieces is None:
                drive(*place[3][:2], place[3][1], joined=False)
            for k, start, end in pieces or []:
                if start != end:
                    drive(k, start, end, joined=True)
            mark(place)
        rows = []
        for edge in edges:
            line = np.array(edge["line"])
            if len(line) < 2 and len(edges) > 1 and not edge["points"]:
                continue
            turns = np.degrees(np.arctan2(*np.diff(line, axis=0).T)) % 360 if len(line) > 1 else [None]
            index = [p[0] for p in edge["points"]]
            length = edge["length"]
            rows.append((shape_id, len(rows), edge["way"][0], turns[0], turns[-1], min(index, default=None), max(index, default=None), length / 1000,
                         [{"lon": x / graph.kx, "lat": y / graph.ky} for x, y in line],
                         [dict(zip(("idx", "lon", "lat", "distance_along_edge", "distance_from_trace_point"),
                                   (i, x, y, min(1.0, along / length) if length else 0.0, off))) for i, x, y, along, off in edge["points"]]))
        return rows

    def solve(points: pd.DataFrame, segs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(points) and len(segs):
            graph = RoadGraph(segs)
            rows = edges_of(points.shape_id.iloc[0], graph, *_best_path(graph, points.sort_values("idx"), radius_m, sigma_m, beta_m))
        out = pd.DataFrame(rows, columns=EDGE_COLUMNS)
        return out.astype({"begin_shape_index": "Int32", "end_shape_index": "Int32"})
    return solve


def shape_map_match(lines: DataFrame, roads: DataFrame, radius_m: float = 50.0, sigma_m: float = 10.0,
                    beta_m: float = 20.0, conversion: geo.DegreeConversion = CONVERSION) -> DataFrame:
    """Snap each shape line to a connected path over the roads; one row per matched edge.

    An edge is what the path drives along one road, with its line, length in km and the
    headings at both ends.  ``matched_points`` holds the shape points that lie on it, with
    their place along the edge (0 to 1) and distance in metres; the shape index range covers
    them and is NULL for an edge passed between two points.  Neighbouring edges share a vertex,
    unless no road joins the two sides.  Speed, grade and ids are not known offline and stay NULL.
    """
    points = lines.select("shape_id", F.posexplode("the_geom").alias("idx", "p")).select("shape_id", "idx", "p.lon", "p.lat")
    segments = corridors(places_along(lines), road_segment_table(roads), 2 * radius_m, conversion).withColumnRenamed("shape_id", "_shape")
    edges = points.groupBy("shape_id").cogroup(segments.groupBy("_shape")).applyInPandas(_solve(radius_m, sigma_m, beta_m), EDGE_DDL)
    r = roads.select("way_id", F.col("name").alias("names"), F.col("type").alias("road_class"))
    return (edges.join(r, "way_id", "left")
            .select("shape_id", "edge_seq_num", "names", "way_id", F.lit(None).cast("string").alias("sign"),
                    "begin_heading", "end_heading", "begin_shape_index", "end_shape_index",
                    F.lit(None).cast("double").alias("weighted_grade"), F.lit(None).cast("long").alias("id"),
                    F.lit(None).cast("int").alias("speed"), "length", "road_class", "the_geom", "matched_points"))
