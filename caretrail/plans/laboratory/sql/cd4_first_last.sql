-- uses: cd4_rows
SELECT DISTINCT nid, codparametro,
    a.dataresultado AS first_date, a.resultado AS first_result, a.severity AS first_severity,
    b.dataresultado AS last_date, b.resultado AS last_result, b.severity AS last_severity,
    date_diff('month', first_date, last_date)::INT AS month_diff,
    (last_date - first_date)::INT AS day_diff
FROM cd4_rows a
JOIN cd4_rows b USING (nid, codparametro)
WHERE a.from_first = 1 AND b.from_last = 1
