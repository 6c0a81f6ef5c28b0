-- needs: matched, edges
WITH base AS (SELECT *, datetime::DATE AS trip_date FROM matched WHERE way_id IS NOT NULL),
ends AS (
  SELECT scheduled_trip_id, trip_date, way_id,
    arg_min_null(deviation, (datetime, edge_seq_num)) AS way_start_deviation,
    arg_max_null(deviation, (datetime, edge_seq_num)) AS way_end_deviation
  FROM base GROUP BY ALL),
lines AS (
  SELECT p.scheduled_trip_id, p.trip_date, p.way_id, list(e.the_geom ORDER BY p.edge_seq_num, p.shape_id) AS way_geom
  FROM (SELECT DISTINCT scheduled_trip_id, trip_date, way_id, shape_id, edge_seq_num FROM base) p
  LEFT JOIN edges e USING (shape_id, edge_seq_num)
  GROUP BY ALL)
SELECT scheduled_trip_id, trip_date, way_id, way_start_deviation, way_end_deviation,
  way_end_deviation - way_start_deviation AS deviation_change, way_geom
FROM ends JOIN lines USING (scheduled_trip_id, trip_date, way_id)
