-- The distinct laboratory rows, typed, with how often each is stored.
SELECT
    nid, accessfilepath, copies, l.resultado AS stored_result,
    nullif(upper(trim(codexame, ' ')), '') AS codexame,
    nullif(upper(trim(codparametro, ' ')), '') AS codparametro,
    CASE WHEN regexp_full_match(trim(l.resultado, ' '), '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(l.resultado AS DOUBLE)
    END AS resultado,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM (SELECT *, count(*) AS copies FROM t_resultadoslaboratorio GROUP BY ALL) l
