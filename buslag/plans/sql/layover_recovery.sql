-- needs: all_pings, reduced_trips
WITH runs AS (
  SELECT transit_system, route_id, direction_id, scheduled_trip_id, trip_start_time, vehicle_id,
    arg_min(deviation, datetime) AS first_deviation, arg_max(deviation, datetime) AS late_in,
    arg_max_null(trip_end_time, datetime) AS trip_end_time
  FROM all_pings JOIN reduced_trips USING (scheduled_trip_id) WHERE deviation IS NOT NULL
  GROUP BY transit_system, route_id, direction_id, scheduled_trip_id, trip_start_time, vehicle_id),
successive AS (
  SELECT *, lead(first_deviation) OVER bus AS late_out, epoch(lead(trip_start_time) OVER bus - trip_end_time) / 60 AS planned
  FROM runs WINDOW bus AS (PARTITION BY transit_system, vehicle_id ORDER BY trip_start_time, scheduled_trip_id))
SELECT transit_system, route_id, direction_id, hour(trip_end_time) AS hour, count(*) AS n_layovers, avg(planned) AS planned_min,
  avg(late_in) AS late_in, avg(late_out) AS late_out, avg(late_in) - avg(late_out) AS recovered,
  count(*) FILTER (WHERE planned < late_in) AS n_too_short
FROM successive WHERE planned BETWEEN 0 AND 60
GROUP BY ALL
