-- needs: reduced_trips
SELECT * FROM reduced_trips
