-- uses: pickups
SELECT *,
    count(*) OVER patient AS n_tied,
    count(DISTINCT (dataproxima, codregime)) OVER patient > 1 AS ambiguous
FROM (
    SELECT accessfilepath, idtarv, nid, datatarv, dataproxima, codregime
    FROM pickups
    WHERE datatarv < DATE '2020-01-01'
    QUALIFY rank() OVER (PARTITION BY accessfilepath, nid ORDER BY datatarv DESC) = 1
)
WINDOW patient AS (PARTITION BY accessfilepath, nid)
