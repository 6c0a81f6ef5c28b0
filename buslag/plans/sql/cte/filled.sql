-- needs: snapped, edges
-- Edges strictly between a snapped ping's edge and the next ping's, per run in time order.
SELECT s.run_id, s.scheduled_trip_id, s.trip_start_time, s.vehicle_id, s.datetime, s.deviation,
  e.way_id, e.start_point_num, e.end_point_num, e.begin_heading, e.end_heading, e.weighted_grade,
  e.speed, e.road_class, e.length, e.shape_id, e.edge_seq_num, NULL::DOUBLE AS dist_meters, 1 AS interp,
  s.trip_shape_id, s.route_id
FROM (SELECT *, lead(edge_seq_num) OVER (PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id
                                         ORDER BY datetime) AS next_edge
      FROM snapped) s
JOIN edges e ON e.shape_id = s.shape_id AND e.edge_seq_num > s.edge_seq_num AND e.edge_seq_num < s.next_edge
