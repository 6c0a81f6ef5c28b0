-- needs: headways
SELECT route_id, way_id, start_point_num, end_point_num, count(*) AS n_entries,
  count(*) FILTER (WHERE headway_s < 120) AS n_bunched, min(headway_s) AS min_headway_s
FROM headways GROUP BY ALL
