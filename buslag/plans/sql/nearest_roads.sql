-- needs: trace_edges
-- Planar degree distance from the centre (-77.036432, 38.907279) to each road's segments
-- (to the vertex for one-point parts); ranked by distance then way_id, first 9000.
WITH layer AS (SELECT * FROM roads WHERE way_id IN (SELECT way_id FROM trace_edges WHERE way_id IS NOT NULL)),
segs AS (
  SELECT way_id, l[i].lon AS ax, l[i].lat AS ay, l[CASE WHEN len(l) = 1 THEN 1 ELSE i + 1 END].lon AS bx,
         l[CASE WHEN len(l) = 1 THEN 1 ELSE i + 1 END].lat AS by_
  FROM (SELECT way_id, unnest(the_geom) AS l FROM layer) x,
       LATERAL (SELECT i FROM range(1, greatest(len(x.l), 2)) AS t(i))
  WHERE len(l) > 0),
d AS (
  SELECT way_id, min(sqrt(power(-77.036432 - (ax + t * (bx - ax)), 2) + power(38.907279 - (ay + t * (by_ - ay)), 2))) AS distance_deg
  FROM (SELECT *, CASE WHEN (bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay) > 0
                       THEN greatest(0.0, least(1.0, ((-77.036432 - ax) * (bx - ax) + (38.907279 - ay) * (by_ - ay))
                                                     / ((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay))))
                       ELSE 0.0 END AS t FROM segs)
  GROUP BY way_id)
SELECT (row_number() OVER (ORDER BY d.distance_deg, l.way_id))::INTEGER AS rank, l.way_id, l.name, l.type, l.z_order,
       d.distance_deg
FROM layer l JOIN d USING (way_id)
ORDER BY d.distance_deg, l.way_id LIMIT 9000
