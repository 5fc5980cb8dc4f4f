-- Every stored other medicine, typed.
SELECT
    nid, accessfilepath,
    nullif(upper(trim(codtratamento, ' ')), '') AS codtratamento,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM t_tratamentoseguimento
