-- needs: decoded_shapes
SELECT * FROM decoded_shapes
