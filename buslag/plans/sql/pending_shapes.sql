-- needs: pings, reduced_trips, shape_lengths
SELECT r.shape_id, count(*) AS n_runs, l.length_km
FROM (SELECT DISTINCT p.scheduled_trip_id, p.trip_start_time, p.vehicle_id, t.shape_id
      FROM pings p JOIN reduced_trips t USING (scheduled_trip_id)
      WHERE p.datetime BETWEEN TIMESTAMP '2026-03-04 15:30:00' AND TIMESTAMP '2026-03-04 19:30:00'
        AND NOT EXISTS (SELECT 1 FROM pings q WHERE q.scheduled_trip_id = p.scheduled_trip_id
                        AND q.trip_start_time = p.trip_start_time AND q.vehicle_id = p.vehicle_id
                        AND q.datetime < TIMESTAMP '2026-03-04 15:30:00')) r
LEFT JOIN shape_lengths l USING (shape_id)
WHERE r.shape_id IS NOT NULL
GROUP BY r.shape_id, l.length_km
ORDER BY n_runs DESC, r.shape_id
