-- needs: shape_lines
-- Chunk 0: points 1..90; chunk k > 0: points 90k..90k+90 (the previous chunk's last point first).
SELECT shape_id, k::INTEGER AS chunk_num,
  the_geom[CASE WHEN k = 0 THEN 1 ELSE 90 * k END : CASE WHEN k = 0 THEN 90 ELSE 90 * k + 90 END] AS the_geom,
  len(the_geom[CASE WHEN k = 0 THEN 1 ELSE 90 * k END : CASE WHEN k = 0 THEN 90 ELSE 90 * k + 90 END])::INTEGER AS n_points
FROM shape_lines, range(0, CASE WHEN n_points <= 90 THEN 1 ELSE 1 + ceil((n_points - 90) / 90.0)::BIGINT END) AS t(k)
WHERE n_points > 0
