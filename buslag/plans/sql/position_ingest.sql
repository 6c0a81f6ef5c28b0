-- needs: pings
SELECT run_id, datetime, deviation, direction_num, direction_text, lat, lon, route_short_name, trip_end_time,
  trip_headsign, scheduled_trip_id, trip_start_time, vehicle_id, the_geom FROM pings
