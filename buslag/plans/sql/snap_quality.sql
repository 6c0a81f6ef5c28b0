-- needs: snapped
SELECT trip_shape_id AS shape_id, count(*) AS n_pings, count(*) FILTER (WHERE edge_seq_num IS NULL) AS n_unmatched,
  avg(dist_meters) AS mean_dist_m, max(dist_meters) AS max_dist_m
FROM snapped GROUP BY trip_shape_id
