-- uses: viral_loads, patients
SELECT
    nid, accessfilepath, hdd, provincia, distrito, designacao, sexo, datainiciotarv,
    date_diff('month', datainiciotarv, DATE '2019-12-21')::INT AS months_on_art,
    dataresultado, vl_status
FROM (
    SELECT DISTINCT ON (nid) * FROM viral_loads WHERE resultado IS NOT NULL
    ORDER BY nid, dataresultado DESC, resultado DESC, accessfilepath DESC
)
JOIN patients USING (accessfilepath, nid)
WHERE dataresultado BETWEEN '2018-12-21' AND '2019-12-21' AND months_on_art >= 3
