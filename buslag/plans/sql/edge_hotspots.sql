-- needs: edge_changes, edges
SELECT g.shape_id, g.edge_seq_num, round(g.m::DECIMAL(38, 18), 2)::DOUBLE AS avg_deviation_change, g.n AS n_runs,
       e.names, e.the_geom
FROM (SELECT shape_id, edge_seq_num, avg(deviation_change) AS m, count(*) AS n FROM edge_changes
      WHERE deviation_change IS NOT NULL GROUP BY ALL HAVING count(*) > 10 AND avg(deviation_change) > 0) g
LEFT JOIN edges e USING (shape_id, edge_seq_num)
ORDER BY g.m DESC, g.shape_id, g.edge_seq_num
