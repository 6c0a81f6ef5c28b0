-- needs: pings
SELECT scheduled_trip_id, datetime, vehicle_id, trip_start_time, deviation, lat, lon, route_short_name
FROM (SELECT *, row_number() OVER (PARTITION BY scheduled_trip_id
                                   ORDER BY datetime DESC, vehicle_id, trip_start_time) AS rn FROM pings)
WHERE rn = 1
