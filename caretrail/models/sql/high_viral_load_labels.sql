-- The patients whom the viral load model scores, and their first result of the year.
-- uses: patients, pickups, viral_loads
SELECT accessfilepath, nid, regexp_matches(nid, '[012]$') AS held_out,
    (resultado >= 1000)::INT AS high_load
FROM patients
SEMI JOIN (FROM pickups WHERE datatarv < DATE '2019-01-01') USING (accessfilepath, nid)
LEFT JOIN (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM viral_loads
    WHERE year(dataresultado) = 2019 AND resultado IS NOT NULL
    ORDER BY dataresultado, resultado
) USING (accessfilepath, nid)
