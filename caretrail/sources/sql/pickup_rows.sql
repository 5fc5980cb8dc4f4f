-- The distinct rows of t_tarv, typed, with how often each is stored.
SELECT
    idtarv, nid, accessfilepath, dias, copies,
    make_timestamp(epoch_us(entered_at)) AS entered_utc,
    nullif(upper(trim(codregime, ' ')), '') AS codregime,
    nullif(upper(trim(tipotarv, ' ')), '') AS tipotarv,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM (SELECT *, count(*) AS copies FROM t_tarv GROUP BY ALL)
