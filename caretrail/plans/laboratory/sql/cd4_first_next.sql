-- uses: cd4_rows, patients
SELECT DISTINCT
    a.nid, codparametro, a.accessfilepath, hdd, provincia, distrito, designacao, datainiciotarv,
    a.dataresultado AS first_date, a.resultado AS first_result, a.severity AS first_severity,
    b.dataresultado AS next_date, b.resultado AS next_result, b.severity AS next_severity,
    (next_date - first_date)::INT AS days_first_next,
    (first_date - datainiciotarv)::INT AS days_start_first,
    (next_date - datainiciotarv)::INT AS days_start_next
FROM (FROM cd4_rows WHERE from_first_dated = 1 AND dataresultado IS NOT NULL) a
LEFT JOIN (FROM cd4_rows WHERE from_first_dated = 2 AND dataresultado IS NOT NULL) b
    USING (nid, codparametro)
LEFT JOIN patients p ON p.nid = a.nid AND p.accessfilepath = a.accessfilepath
