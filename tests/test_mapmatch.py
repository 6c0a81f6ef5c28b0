"""Offline map matching recovers a known road path from noisy points.

The path is the stored matcher geometry of each shape, which lies on the roads;
the noise (about 4 m) is made up for the test.
"""

import os
import random

from buslag.operators import mapmatch, shapes
from buslag.plans.transit import TransitData
from buslag.sources import traces


def test_recovers_known_path(spark, data_root):
    d = TransitData(spark, os.path.join(data_root, "sf0.01"))
    rnd = random.Random(5)
    lines = traces.decoded_lines(d.decoded_shapes).collect()
    noisy = [(r.shape_id, [(p.lon + rnd.gauss(0, 4e-5), p.lat + rnd.gauss(0, 4e-5)) for p in r.line])
             for r in lines]
    df = spark.createDataFrame(noisy, "shape_id string, the_geom array<struct<lon:double,lat:double>>")
    out = mapmatch.shape_map_match(df, d.roads).collect()
    truth = {}
    for e in traces.trace_edges_parse(d.trace_responses).collect():
        for i in range(e.begin_shape_index, e.end_shape_index + 1):
            truth.setdefault((e.shape_id, i), set()).add(e.way_id)
    hits = [e.way_id in truth.get((e.shape_id, p.idx), set()) for e in out for p in e.matched_points]
    assert len(hits) >= 0.95 * len(truth)
    assert sum(hits) >= 0.95 * len(hits)
    by_shape = {}
    for e in out:
        by_shape.setdefault(e.shape_id, []).append(e)
    for edges in by_shape.values():
        edges.sort(key=lambda e: e.edge_seq_num)
        assert [e.edge_seq_num for e in edges] == list(range(len(edges)))
        index = [p.idx for e in edges for p in e.matched_points]
        assert index == sorted(set(index))
        assert all(a.the_geom[-1] == b.the_geom[0] for a, b in zip(edges, edges[1:]))
    # The path is as long as the known one, within 5%.
    known = {r.shape_id: r.km for r in shapes.shape_lengths(traces.decoded_lines(d.decoded_shapes).withColumnRenamed("line", "the_geom"))
             .withColumnRenamed("length_km", "km").collect()}
    far = {s: (sum(e.length for e in edges), known[s]) for s, edges in by_shape.items() if abs(sum(e.length for e in edges) / known[s] - 1) > 0.05}
    assert not far


def test_a_path_breaks_only_where_no_road_joins(spark):
    # Made-up roads: two that meet at a corner, and one apart from them.
    roads = [(1, "a", "x", [[(0.0, 0.0), (0.002, 0.0)]]), (2, "b", "x", [[(0.002, 0.0), (0.002, 0.002)]]), (3, "c", "x", [[(0.01, 0.01), (0.012, 0.01)]])]
    roads = spark.createDataFrame(roads, "way_id long, name string, type string, the_geom array<array<struct<lon:double,lat:double>>>")
    lines = [("s", [(0.0, 0.00001), (0.0021, 0.0015), (0.0101, 0.01), (0.0119, 0.01)]), ("far", [(1.0, 1.0), (1.1, 1.0)])]
    lines = spark.createDataFrame(lines, "shape_id string, the_geom array<struct<lon:double,lat:double>>")
    got = sorted(mapmatch.shape_map_match(lines, roads).collect(), key=lambda e: e.edge_seq_num)
    assert [(e.shape_id, e.way_id, [p.idx for p in e.matched_points]) for e in got] == [("s", 1, [0]), ("s", 2, [1]), ("s", 3, [2, 3])]
    assert got[0].the_geom[-1] == got[1].the_geom[0] and [round(e.begin_heading) % 360 for e in got] == [90, 0, 90]
    assert abs(got[2].length - 0.2) < 0.01
