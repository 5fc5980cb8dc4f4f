-- uses: results
SELECT *,
    CASE WHEN resultado >= 1000 THEN 'FAILED' WHEN resultado < 1000 THEN 'NOT FAILED' END AS vl_status
FROM results
WHERE codexame = 'CARGA VIRAL'
