-- needs: run_delay_gain
SELECT route_short_name, hour(trip_start_time)::INTEGER AS start_hour, count(*) AS n_runs, avg(gain) AS mean_gain,
  max(gain) AS max_gain, count(*) FILTER (WHERE gain > 0) AS n_late_runs
FROM run_delay_gain GROUP BY ALL
