-- needs: edge_changes, edges
SELECT names, n_changes, round(m::DECIMAL(38, 18), 2)::DOUBLE AS avg_deviation_change FROM (
  SELECT e.names, count(*) AS n_changes, avg(c.deviation_change) AS m
  FROM edge_changes c JOIN edges e USING (shape_id, edge_seq_num)
  WHERE c.deviation_change IS NOT NULL AND e.names IS NOT NULL
  GROUP BY e.names HAVING count(*) > 10 AND avg(c.deviation_change) > 0)
ORDER BY m DESC, names LIMIT 25
