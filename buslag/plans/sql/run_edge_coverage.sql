-- needs: matched, reduced_trips, edges
SELECT m.scheduled_trip_id, m.trip_start_time, m.vehicle_id, t.shape_id,
  coalesce(e.n, 0) AS n_shape_edges, m.n_seen, CASE WHEN e.n > 0 THEN m.n_seen / e.n END AS coverage
FROM (SELECT scheduled_trip_id, trip_start_time, vehicle_id, count(DISTINCT edge_seq_num) AS n_seen
      FROM matched GROUP BY ALL) m
JOIN reduced_trips t USING (scheduled_trip_id)
LEFT JOIN (SELECT shape_id, count(*) AS n FROM edges GROUP BY shape_id) e ON e.shape_id = t.shape_id
