-- needs: pings
SELECT NULL::BIGINT AS run_id, scheduled_trip_id, trip_start_time, vehicle_id, count(*) AS n_pings,
  min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM pings GROUP BY scheduled_trip_id, trip_start_time, vehicle_id
