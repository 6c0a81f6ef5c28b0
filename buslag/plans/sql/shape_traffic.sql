-- needs: pings, reduced_trips
SELECT t.shape_id, count(DISTINCT p.scheduled_trip_id) AS n_trips, count(*) AS n_pings
FROM pings p JOIN reduced_trips t USING (scheduled_trip_id)
WHERE t.shape_id IN (SELECT shape_id FROM shapes)
GROUP BY t.shape_id
ORDER BY n_trips DESC, n_pings DESC, t.shape_id
