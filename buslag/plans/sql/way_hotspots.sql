-- needs: way_changes, road_points
-- Spans with more than one change and a positive mean change, worst first, with the
-- vertices of the lowest part holding both point numbers, in travel order.
SELECT g.way_id, g.start_point_num, g.end_point_num,
  round(g.m::DECIMAL(38, 18), 2)::DOUBLE AS avg_deviation_change, g.n AS n_runs,
  (SELECT list({'lon': v.lon, 'lat': v.lat}
               ORDER BY CASE WHEN g.start_point_num <= g.end_point_num THEN v.point_num ELSE -v.point_num END)
   FROM road_points v
   WHERE v.way_id = g.way_id
     AND v.point_num BETWEEN least(g.start_point_num, g.end_point_num) AND greatest(g.start_point_num, g.end_point_num)
     AND v.line_num = (SELECT min(w.line_num) FROM road_points w WHERE w.way_id = g.way_id
                         AND w.point_num = greatest(g.start_point_num, g.end_point_num))) AS the_geom
FROM (SELECT way_id, start_point_num, end_point_num, avg(deviation_change) AS m, count(*) AS n
      FROM way_changes
      WHERE deviation_change IS NOT NULL AND start_point_num IS NOT NULL AND end_point_num IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1 AND avg(deviation_change) > 0) g
ORDER BY g.m DESC, g.way_id, g.start_point_num, g.end_point_num
