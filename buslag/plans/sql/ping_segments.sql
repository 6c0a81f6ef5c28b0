-- needs: matched, road_segments
SELECT m.scheduled_trip_id, m.trip_start_time, m.vehicle_id, m.datetime, m.edge_seq_num, m.way_id, s.line_num,
  s.point_num, m.deviation, s.the_geom
FROM matched m JOIN road_segments s
  ON s.way_id = m.way_id
 AND s.point_num BETWEEN least(m.start_point_num, m.end_point_num) AND greatest(m.start_point_num, m.end_point_num)
WHERE m.way_id IS NOT NULL AND m.start_point_num IS NOT NULL AND m.end_point_num IS NOT NULL
