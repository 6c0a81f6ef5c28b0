-- needs: imported_edges
SELECT shape_id, edge_seq_num, way_id, the_geom[1].lon AS start_lon, the_geom[1].lat AS start_lat,
  the_geom[-1].lon AS end_lon, the_geom[-1].lat AS end_lat
FROM imported_edges
