-- needs: trace_edges
SELECT * FROM trace_edges
