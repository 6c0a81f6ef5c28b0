-- needs: matched
-- First and last row of each (run, span) in the 17:00-19:00 slice; change to the next kept row of the same run and way.
SELECT scheduled_trip_id, trip_start_time, vehicle_id, way_id, start_point_num, end_point_num, shape_id,
       edge_seq_num, deviation AS start_deviation, end_deviation, end_deviation - deviation AS deviation_change
FROM (
  SELECT *, lead(deviation) OVER (PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id, way_id
                                  ORDER BY datetime, edge_seq_num) AS end_deviation
  FROM (
    SELECT *,
      row_number() OVER (PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id, way_id, start_point_num,
                         end_point_num ORDER BY datetime, edge_seq_num) AS r1,
      row_number() OVER (PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id, way_id, start_point_num,
                         end_point_num ORDER BY datetime DESC, edge_seq_num DESC) AS r2
    FROM matched
    WHERE way_id IS NOT NULL
      AND datetime BETWEEN TIMESTAMP '2026-03-04 17:00:00' AND TIMESTAMP '2026-03-04 19:00:00'
  ) WHERE r1 = 1 OR r2 = 1
) WHERE r1 = 1
