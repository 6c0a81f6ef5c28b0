-- needs: imported_edges
SELECT shape_id, edge_seq_num, names, way_id, sign, begin_heading, end_heading, begin_shape_index,
  end_shape_index, weighted_grade, id, speed, length, road_class, the_geom
FROM imported_edges
