-- uses: viral_loads, patients
SELECT DISTINCT
    accessfilepath, nid, vl_status, hdd, provincia, distrito, designacao, sexo,
    date_diff('month', datainiciotarv, DATE '2019-06-21')::INT AS months_on_art
FROM viral_loads
JOIN patients USING (accessfilepath, nid)
WHERE resultado IS NOT NULL AND dataresultado BETWEEN '2018-06-21' AND '2019-06-21'
    AND months_on_art >= 3
