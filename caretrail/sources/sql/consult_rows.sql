-- The distinct rows of t_seguimento, typed, with how often each is stored.
SELECT
    nid, accessfilepath, copies,
    make_timestamp(epoch_us(entered_at)) AS entered_utc,
    nullif(upper(trim(estadiooms, ' ')), '') AS estadiooms,
    try_strptime(
        regexp_extract(
            COLUMNS('^data'), '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE
FROM (SELECT *, count(*) AS copies FROM t_seguimento GROUP BY ALL)
