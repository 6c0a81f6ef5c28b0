-- needs: edge_changes
SELECT shape_id, edge_seq_num, n_runs, mean_change,
  sum(mean_change) OVER (PARTITION BY shape_id ORDER BY edge_seq_num) AS cum_delay
FROM (SELECT shape_id, edge_seq_num, count(*) AS n_runs, avg(deviation_change) AS mean_change
      FROM edge_changes WHERE deviation_change IS NOT NULL GROUP BY ALL)
