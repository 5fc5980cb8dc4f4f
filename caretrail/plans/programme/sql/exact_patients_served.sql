-- uses: pickups
SELECT accessfilepath, year(datatarv) AS pickup_year, count(DISTINCT nid) AS n
FROM pickups
GROUP BY CUBE (accessfilepath, year(datatarv))
