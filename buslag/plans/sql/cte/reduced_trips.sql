-- One trip row per scheduled_trip_id: smallest service_id, then trip_id.
SELECT scheduled_trip_id, trip_id, route_id, service_id, shape_id, direction_id, trip_headsign, transit_system
FROM (
  SELECT *, row_number() OVER (PARTITION BY scheduled_trip_id ORDER BY service_id, trip_id) AS rn
  FROM trips WHERE scheduled_trip_id IS NOT NULL
) WHERE rn = 1
