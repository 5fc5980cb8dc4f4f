WITH fields AS (
    SELECT 't_paciente' AS table_name, column_name, accessfilepath, stored
    FROM t_paciente UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS('^data')))
    UNION ALL
    SELECT 't_tarv', column_name, accessfilepath, stored
    FROM t_tarv UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS('^data')))
    UNION ALL
    SELECT 't_seguimento', column_name, accessfilepath, stored
    FROM t_seguimento UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS('^data')))
    UNION ALL
    SELECT 't_resultadoslaboratorio', column_name, accessfilepath, stored
    FROM t_resultadoslaboratorio
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS('^data')))
), dates AS (
    SELECT *, stored IS NULL OR trim(stored, ' ') = '' AS missing,
    try_strptime(
        regexp_extract(
            stored, '^ *((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)( |$)', 1
        ),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE AS day
    FROM fields
)
SELECT table_name, column_name, accessfilepath,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing AND day IS NULL) AS n_unreadable,
    count(day) AS n_readable,
    count(*) FILTER (day = DATE '1900-01-01' OR day > DATE '2020-12-31') AS n_implausible,
    min(day) AS earliest,
    max(day) AS latest
FROM dates
GROUP BY ALL
