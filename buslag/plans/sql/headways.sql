-- needs: matched
SELECT route_id, way_id, start_point_num, end_point_num, scheduled_trip_id, trip_start_time, vehicle_id, entered_at,
  epoch(entered_at - lag(entered_at) OVER (PARTITION BY route_id, way_id, start_point_num, end_point_num
                                           ORDER BY entered_at, scheduled_trip_id, vehicle_id))::DOUBLE AS headway_s
FROM (SELECT route_id, way_id, start_point_num, end_point_num, scheduled_trip_id, trip_start_time, vehicle_id,
             min(datetime) AS entered_at
      FROM matched
      WHERE route_id IS NOT NULL AND way_id IS NOT NULL AND start_point_num IS NOT NULL AND end_point_num IS NOT NULL
      GROUP BY ALL)
