-- needs: edge_changes
SELECT * FROM edge_changes
