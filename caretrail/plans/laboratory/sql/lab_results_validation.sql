-- uses: lab_rows
SELECT codexame, codparametro,
    CASE
        WHEN dataresultado IS NULL THEN 'undated'
        WHEN codexame = 'PCR' AND codparametro IS NULL THEN 'no_value'
        WHEN codexame = 'PCR' THEN 'usable'
        WHEN stored_result IS NULL OR trim(stored_result, ' ') = '' THEN 'no_value'
        WHEN resultado IS NULL THEN 'not_numeric'
        WHEN resultado < 0 THEN 'below_limit'
        WHEN codexame = 'CARGA VIRAL' AND resultado >= 10000000 THEN 'implausible'
        ELSE 'usable'
    END AS verdict,
    count(*) AS n_rows
FROM lab_rows
GROUP BY ALL
