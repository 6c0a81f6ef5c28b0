-- needs: pings
SELECT scheduled_trip_id, trip_start_time, vehicle_id,
  arg_min_null(route_short_name, datetime) AS route_short_name,
  arg_min_null(deviation, datetime) AS first_deviation, arg_max_null(deviation, datetime) AS last_deviation,
  arg_max_null(deviation, datetime) - arg_min_null(deviation, datetime) AS gain,
  count(*) AS n_pings, epoch(max(datetime) - min(datetime))::DOUBLE AS duration_s
FROM pings WHERE deviation IS NOT NULL
GROUP BY ALL
