-- uses: viral_loads, consults
SELECT v.accessfilepath, v.nid, dataresultado, max(resultado) AS vl_value,
    min(dataseguimento) AS followup_date, (followup_date - dataresultado)::INT AS days_to_followup
FROM viral_loads v
LEFT JOIN consults c
    ON c.accessfilepath = v.accessfilepath AND c.nid = v.nid
    AND dataseguimento > dataresultado AND dataseguimento <= dataresultado + 90
WHERE resultado >= 1000
GROUP BY v.accessfilepath, v.nid, dataresultado
