-- uses: bulletin_retention, viral_loads, lab_rows
SELECT accessfilepath, nid, horizon_months, provincia, outcome_date, outcome, vl.*, cd4.*
FROM bulletin_retention b
LEFT JOIN LATERAL (
    SELECT dataresultado AS vl_date, resultado AS vl_value
    FROM viral_loads r
    WHERE r.nid = b.nid AND r.accessfilepath = b.accessfilepath AND dataresultado <= outcome_date
    ORDER BY dataresultado DESC, resultado DESC NULLS LAST
    LIMIT 1
) vl ON true
LEFT JOIN LATERAL (
    SELECT dataresultado AS cd4_date, resultado AS cd4_value
    FROM lab_rows r
    WHERE r.nid = b.nid AND r.accessfilepath = b.accessfilepath AND codexame = 'CD4'
    ORDER BY dataresultado NULLS FIRST, resultado NULLS FIRST
    LIMIT 1
) cd4 ON true
