-- needs: way_changes
SELECT * FROM way_changes
