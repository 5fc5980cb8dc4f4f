-- uses: extract_rows
SELECT *,
    IF(maxofdataproxima - maxofdatatarv BETWEEN 77 AND 106, 1, 0) AS enrol3mo,
    IF(maxofdataproximaconsulta - maxofdataseguimento BETWEEN 168 AND 197, 1, 0) AS enrol6mo
FROM extract_rows
WINDOW card AS (PARTITION BY vintage, nid)
QUALIFY maxofdatatarv IS NOT DISTINCT FROM max(maxofdatatarv) OVER card
    AND maxofdataseguimento IS NOT DISTINCT FROM max(maxofdataseguimento) OVER card
