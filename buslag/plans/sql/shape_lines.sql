-- needs: shape_lines
SELECT * FROM shape_lines
