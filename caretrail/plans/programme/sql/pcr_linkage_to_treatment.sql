-- uses: results, patients, pickups
WITH diagnoses AS (
    SELECT provincia, min(dataresultado) AS diagnosed, min(datatarv) - min(dataresultado) AS wait
    FROM results r
    JOIN patients USING (accessfilepath, nid)
    LEFT JOIN pickups p ON p.accessfilepath = r.accessfilepath AND p.nid = r.nid
        AND datatarv <= DATE '2019-12-21'
    WHERE codexame = 'PCR' AND codparametro = 'POSITIVO'
    GROUP BY provincia, r.accessfilepath, r.nid
)
SELECT provincia,
    (year(diagnosed) + (strftime(diagnosed, '%m-%d') >= '09-21')::INT)::INT AS fiscal_year,
    count(*) AS n_diagnosed,
    count(*) FILTER (wait < 0) AS treated_before,
    count(*) FILTER (wait BETWEEN 0 AND 30) AS started_soon,
    count(*) FILTER (wait > 30) AS started_later,
    count(*) FILTER (wait IS NULL) AS not_started,
    started_soon / nullif(n_diagnosed - treated_before, 0) AS linkage_rate
FROM diagnoses
WHERE diagnosed + 30 <= DATE '2019-12-21'
GROUP BY provincia, fiscal_year
