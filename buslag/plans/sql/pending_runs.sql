-- needs: pings, reduced_trips
-- Runs of route '80' with a ping in 15:30-19:30 that had no ping of a known trip before 15:30.
SELECT DISTINCT p.scheduled_trip_id, p.trip_start_time, p.vehicle_id, t.shape_id
FROM pings p JOIN reduced_trips t USING (scheduled_trip_id)
WHERE p.datetime BETWEEN TIMESTAMP '2026-03-04 15:30:00' AND TIMESTAMP '2026-03-04 19:30:00'
  AND t.route_id = '80'
  AND NOT EXISTS (SELECT 1 FROM pings q WHERE q.scheduled_trip_id = p.scheduled_trip_id
                  AND q.trip_start_time = p.trip_start_time AND q.vehicle_id = p.vehicle_id
                  AND q.datetime < TIMESTAMP '2026-03-04 15:30:00')
