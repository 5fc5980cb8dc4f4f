-- Every stored support group, typed.
SELECT
    numgaac, accessfilepath, hdd,
    nullif(upper(trim(afinidade, ' ')), '') AS afinidade,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM t_gaac
