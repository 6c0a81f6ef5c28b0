-- One ordered line per shape from its distinct points.
SELECT shape_id, list({'lon': lon, 'lat': lat} ORDER BY shape_pt_sequence) AS the_geom,
       count(*)::INTEGER AS n_points
FROM (SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lon::DOUBLE AS lon, shape_pt_lat::DOUBLE AS lat
      FROM shapes)
GROUP BY shape_id
