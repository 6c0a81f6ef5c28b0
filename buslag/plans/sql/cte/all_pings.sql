-- needs: positions_parse
-- Stored pings of the flattened reports and of the raw poll bodies together, from the copy with the smallest poll_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id, datetime ORDER BY poll_id) AS rn
  FROM (SELECT * FROM vehicle_reports UNION ALL BY NAME SELECT * FROM positions_parse)
  WHERE scheduled_trip_id IS NOT NULL AND trip_start_time IS NOT NULL AND vehicle_id IS NOT NULL AND datetime IS NOT NULL
) WHERE rn = 1
