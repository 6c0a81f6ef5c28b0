-- needs: pings, reduced_trips, decoded_shapes, shape_lengths
SELECT t.shape_id, count(DISTINCT p.scheduled_trip_id) AS n_trips, l.length_km
FROM pings p JOIN reduced_trips t USING (scheduled_trip_id)
LEFT JOIN shape_lengths l ON l.shape_id = t.shape_id
WHERE t.shape_id IN (SELECT shape_id FROM decoded_shapes)
GROUP BY t.shape_id, l.length_km
