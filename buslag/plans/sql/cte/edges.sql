-- needs: imported_edges, edge_spans
-- The matched edge table: attributes, line and span vertex numbers.
SELECT e.shape_id, e.edge_seq_num, e.way_id, e.names, e.begin_heading, e.end_heading, e.weighted_grade,
       e.speed, e.road_class, e.length, e.the_geom, s.start_point_num, s.end_point_num
FROM imported_edges e LEFT JOIN edge_spans s
  ON s.shape_id = e.shape_id AND s.edge_seq_num = e.edge_seq_num AND s.way_id = e.way_id
