-- needs: pings, reduced_trips, edges
-- Each ping of a known trip snapped to the nearest edge of its trip's shape: edges whose
-- line lies within 50 * mrad degrees (planar, inclusive), least ceil(metres), then
-- smallest edge_seq_num.  mrad = 1.4629225933212967e-05 at the reference origin.
WITH segs AS (
  SELECT shape_id, edge_seq_num, g[i].lon AS ax, g[i].lat AS ay, g[j].lon AS bx, g[j].lat AS by_
  FROM (SELECT shape_id, edge_seq_num, the_geom AS g FROM edges WHERE len(the_geom) > 0) x,
       LATERAL (SELECT i, CASE WHEN len(x.g) = 1 THEN 1 ELSE i + 1 END AS j
                FROM range(1, greatest(len(x.g), 2)) AS t(i))
), p AS (
  SELECT p.run_id, p.scheduled_trip_id, p.trip_start_time, p.vehicle_id, p.datetime, p.deviation,
         p.lon AS px, p.lat AS py, t.shape_id AS trip_shape_id, t.route_id,
         6378137.0 / sqrt(1 - 0.0066943799901413165 * power(sin(radians(p.lat)), 2))
           * cos(radians(p.lat)) * pi() / 180 AS kx,
         6378137.0 * (1 - 0.0066943799901413165)
           / power(1 - 0.0066943799901413165 * power(sin(radians(p.lat)), 2), 1.5) * pi() / 180 AS ky
  FROM pings p JOIN reduced_trips t USING (scheduled_trip_id)
), pairs AS (
  SELECT p.scheduled_trip_id, p.trip_start_time, p.vehicle_id, p.datetime, s.edge_seq_num,
    px, py, ax, ay, bx - ax AS dx, by_ - ay AS dy, kx, ky
  FROM p JOIN segs s ON s.shape_id = p.trip_shape_id
), dist AS (
  SELECT scheduled_trip_id, trip_start_time, vehicle_id, datetime, edge_seq_num,
    sqrt(power(px - (ax + tp * dx), 2) + power(py - (ay + tp * dy), 2)) AS planar,
    sqrt(power((ax + tm * dx - px) * kx, 2) + power((ay + tm * dy - py) * ky, 2)) AS metric
  FROM (
    SELECT *,
      CASE WHEN dx * dx + dy * dy > 0
           THEN greatest(0.0, least(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS tp,
      CASE WHEN (dx * kx) * (dx * kx) + (dy * ky) * (dy * ky) > 0
           THEN greatest(0.0, least(1.0, ((px - ax) * kx * dx * kx + (py - ay) * ky * dy * ky)
                                          / ((dx * kx) * (dx * kx) + (dy * ky) * (dy * ky)))) ELSE 0.0 END AS tm
    FROM pairs)
), per_edge AS (
  SELECT scheduled_trip_id, trip_start_time, vehicle_id, datetime, edge_seq_num,
         min(planar) AS planar, ceil(round(min(metric), 6)) AS dist_meters
  FROM dist GROUP BY ALL
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id, datetime
                                 ORDER BY dist_meters, edge_seq_num) AS rn
    FROM per_edge WHERE planar <= 50 * 1.4629225933212967e-05
  ) WHERE rn = 1
)
SELECT p.run_id, p.scheduled_trip_id, p.trip_start_time, p.vehicle_id, p.datetime, p.deviation,
  e.way_id, e.start_point_num, e.end_point_num, e.begin_heading, e.end_heading, e.weighted_grade,
  e.speed, e.road_class, e.length, e.shape_id, e.edge_seq_num, b.dist_meters::DOUBLE AS dist_meters,
  0 AS interp, p.trip_shape_id, p.route_id
FROM p
LEFT JOIN best b USING (scheduled_trip_id, trip_start_time, vehicle_id, datetime)
LEFT JOIN edges e ON e.shape_id = p.trip_shape_id AND e.edge_seq_num = b.edge_seq_num
