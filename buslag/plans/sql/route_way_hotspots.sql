-- needs: way_changes, reduced_trips
SELECT t.route_id, c.way_id, c.start_point_num, c.end_point_num,
  round(avg(c.deviation_change)::DECIMAL(38, 18), 2)::DOUBLE AS avg_deviation_change, count(*) AS n_runs
FROM way_changes c JOIN reduced_trips t USING (scheduled_trip_id)
WHERE c.deviation_change IS NOT NULL AND c.start_point_num IS NOT NULL AND c.end_point_num IS NOT NULL
GROUP BY ALL HAVING count(*) > 1 AND avg(c.deviation_change) > 0
