-- uses: patients, results, consults
WITH starters AS (
    SELECT provincia, year(datainiciotarv)::INT AS start_year,
        (
            SELECT min(resultado) FROM results r
            WHERE r.accessfilepath = p.accessfilepath AND r.nid = p.nid
                AND codexame = 'CD4' AND codparametro = 'ABSOLUTO'
                AND dataresultado - datainiciotarv BETWEEN -180 AND 30
        ) AS lowest_cd4,
        (
            SELECT bool_or(regexp_matches(estadiooms, '^(III|IV)')) FROM consults c
            WHERE c.accessfilepath = p.accessfilepath AND c.nid = p.nid
                AND dataseguimento - datainiciotarv BETWEEN -180 AND 30
        ) AS late_stage
    FROM patients p
    WHERE datainiciotarv >= DATE '2012-01-01'
)
SELECT provincia, start_year, count(*) AS n_started,
    count(*) FILTER (lowest_cd4 IS NOT NULL OR late_stage IS NOT NULL) AS n_assessed,
    count(lowest_cd4) AS n_with_cd4,
    count(*) FILTER (lowest_cd4 < 200 OR late_stage) AS n_advanced,
    n_advanced / nullif(n_assessed, 0) AS advanced_rate
FROM starters
GROUP BY provincia, start_year
