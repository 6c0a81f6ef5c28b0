-- needs: matched
-- Last minus first deviation per run and edge; NULL for a single row.
SELECT scheduled_trip_id, trip_start_time, vehicle_id, shape_id, edge_seq_num,
  arg_min_null(way_id, datetime) AS way_id,
  arg_min_null(deviation, datetime) AS start_deviation,
  CASE WHEN count(*) > 1 THEN arg_max_null(deviation, datetime) END AS end_deviation,
  CASE WHEN count(*) > 1 THEN arg_max_null(deviation, datetime) END - arg_min_null(deviation, datetime) AS deviation_change
FROM matched WHERE way_id IS NOT NULL
GROUP BY scheduled_trip_id, trip_start_time, vehicle_id, shape_id, edge_seq_num
