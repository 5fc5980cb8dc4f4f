-- Every stored tracing, typed.
SELECT
    nid, accessfilepath, codreferencia,
    nullif(upper(trim(codmotivoabandono, ' ')), '') AS codmotivoabandono,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM t_buscaactiva
