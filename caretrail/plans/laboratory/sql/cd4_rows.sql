-- CD4 counts and percentages with a card number, dated or not.
-- uses: lab_rows
SELECT *,
    CASE
        WHEN codparametro = 'PERCENTUAL' THEN NULL
        WHEN resultado >= 500 THEN 'NOT SIGNIFICANT IMMUNOSUPPRESION'
        WHEN resultado >= 350 AND resultado <= 499 THEN 'MILD IMMUNOSUPPRESION'
        WHEN resultado >= 200 AND resultado <= 349 THEN 'ADVANCED IMMUNOSUPPRESION'
        WHEN resultado < 200 THEN 'SEVERE IMMUNOSUPPRESION'
    END AS severity,
    dense_rank() OVER (series ORDER BY dataresultado NULLS FIRST) AS from_first,
    dense_rank() OVER (series ORDER BY dataresultado NULLS LAST) AS from_first_dated,
    dense_rank() OVER (series ORDER BY dataresultado DESC NULLS LAST) AS from_last
FROM lab_rows
WHERE nid IS NOT NULL AND codexame = 'CD4' AND codparametro IN ('ABSOLUTO', 'PERCENTUAL')
WINDOW series AS (PARTITION BY nid, codparametro)
