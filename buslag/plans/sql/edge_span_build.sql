-- needs: edges
SELECT * FROM edges
