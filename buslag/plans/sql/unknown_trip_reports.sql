SELECT scheduled_trip_id, count(*) AS n_rows,
  count(DISTINCT (trip_start_time, vehicle_id, datetime)) AS n_pings,
  count(DISTINCT vehicle_id) AS n_vehicles, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM vehicle_reports r
WHERE scheduled_trip_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.scheduled_trip_id = r.scheduled_trip_id)
GROUP BY scheduled_trip_id
