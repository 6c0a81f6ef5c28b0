-- needs: trace_edges, decoded_shapes
-- Edges with their own line: decoded points whose number lies in [begin, end] index.
SELECT e.*, list({'lon': p.lon, 'lat': p.lat} ORDER BY p.shape_seq_num) AS the_geom
FROM trace_edges e JOIN decoded_shapes p
  ON p.shape_id = e.shape_id AND p.shape_seq_num BETWEEN e.begin_shape_index AND e.end_shape_index
GROUP BY ALL
