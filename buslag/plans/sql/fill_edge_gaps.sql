-- needs: filled
SELECT * EXCLUDE (trip_shape_id, route_id) FROM filled
