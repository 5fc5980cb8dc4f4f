-- uses: viral_loads, pickups
WITH pairs AS (
    SELECT accessfilepath, nid, dataresultado AS first_date, max(resultado) AS first_result,
        lead(dataresultado) OVER tests AS second_date,
        lead(max(resultado)) OVER tests AS second_result
    FROM viral_loads
    WHERE resultado IS NOT NULL
    GROUP BY accessfilepath, nid, dataresultado
    WINDOW tests AS (PARTITION BY accessfilepath, nid ORDER BY dataresultado)
), final_runs AS (
    SELECT pairs.*, codregime, datatarv
    FROM pairs JOIN pickups USING (accessfilepath, nid)
    WHERE first_result > 1000 AND second_result > 1000
        AND second_date <= first_date + INTERVAL 3 MONTH
        AND datatarv <= first_date AND codregime IS NOT NULL
    QUALIFY count(DISTINCT codregime) OVER (
        PARTITION BY accessfilepath, nid, first_date
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ) = 1
)
SELECT DISTINCT ON (accessfilepath, nid) *
FROM (SELECT * EXCLUDE (datatarv), min(datatarv) AS regimen_start FROM final_runs GROUP BY ALL)
WHERE regimen_start + INTERVAL 6 MONTH <= first_date
ORDER BY accessfilepath, nid, first_date
