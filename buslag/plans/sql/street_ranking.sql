-- needs: edges
SELECT * FROM (SELECT names, count(*) AS value FROM edges WHERE names IS NOT NULL
               GROUP BY names ORDER BY value DESC, names LIMIT 25)
ORDER BY value, names
