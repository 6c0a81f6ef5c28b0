-- needs: shape_lengths
SELECT * FROM shape_lengths
