-- needs: matched
SELECT * FROM matched
