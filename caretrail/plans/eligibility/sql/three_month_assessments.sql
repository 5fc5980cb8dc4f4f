-- Three-month eligibility at the dates of both vintages of extracts.
-- uses: patients, viral_loads, pickups, membership_rows
WITH latest_loads AS (
    SELECT eval_date, accessfilepath, nid, dataresultado AS vl_date, max(resultado) AS vl_value
    FROM (SELECT *, unnest([DATE '2019-03-21', DATE '2019-09-21']) AS eval_date FROM viral_loads)
    WHERE dataresultado < eval_date AND resultado < 10000000
    GROUP BY eval_date, accessfilepath, nid, dataresultado
    QUALIFY dataresultado = max(dataresultado) OVER (PARTITION BY eval_date, nid)
), grounds AS (
    SELECT eval_date, accessfilepath, nid, hdd, provincia, distrito, designacao, sexo,
        date_diff('year', datanasc, eval_date)::INT AS age,
        least(datainiciotarv, (
            SELECT min(datatarv) FROM pickups v
            WHERE v.accessfilepath = p.accessfilepath AND v.nid = p.nid AND datatarv < eval_date
        )) AS revised_start,
        vl_date, vl_value,
        EXISTS (
            FROM membership_rows m
            WHERE m.accessfilepath = p.accessfilepath AND m.nid = p.nid
                AND datainscricao IS NOT NULL AND (datasaida IS NULL OR datasaida >= eval_date)
        ) AS in_group
    FROM patients p JOIN latest_loads USING (accessfilepath, nid)
)
SELECT *, IF(vl_value < 1000 AND NOT in_group, 'Elegible', ' Not Elegible') AS eligibility
FROM grounds
WHERE age >= 9 AND date_diff('month', revised_start, eval_date) >= 6
