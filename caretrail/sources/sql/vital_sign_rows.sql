-- Every stored vital sign, typed.
SELECT
    nid, accessfilepath,
    nullif(upper(trim(codobservacao, ' ')), '') AS codobservacao,
    CASE WHEN regexp_full_match(trim(valor, ' '), '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(valor AS DOUBLE)
    END AS valor,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM t_observacaopaciente
