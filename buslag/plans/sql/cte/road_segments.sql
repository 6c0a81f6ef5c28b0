-- needs: road_points
SELECT way_id, line_num, point_num,
  CASE WHEN lead(point_num) OVER w IS NOT NULL
       THEN [{'lon': lon, 'lat': lat}, {'lon': lead(lon) OVER w, 'lat': lead(lat) OVER w}] END AS the_geom
FROM road_points
WINDOW w AS (PARTITION BY way_id, line_num ORDER BY point_num)
