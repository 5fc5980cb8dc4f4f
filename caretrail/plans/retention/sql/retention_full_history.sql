-- uses: patients, pickup_rows, consult_rows, membership_rows, group_rows
SELECT
    accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, datanasc, idade,
    datainiciotarv, datasaidatarv, codestado,
    (datainiciotarv + INTERVAL 12 MONTH)::DATE AS outcome_date,
    max_pickup, max_next_pickup, max_consult, max_next_consult, group_start,
    CASE
        WHEN (datasaidatarv IS NULL OR datasaidatarv < max_pickup OR datasaidatarv < max_consult
                OR datasaidatarv > outcome_date)
            AND ((max_pickup > outcome_date - 90 AND max_pickup <= outcome_date)
                OR (max_consult > outcome_date - 90 AND max_consult <= outcome_date)
                OR (max_next_pickup > outcome_date - 60 AND max_next_pickup <= outcome_date))
            THEN 'Retained'
        ELSE 'Not Retained'
    END AS status,
    CASE
        WHEN status = 'Retained' THEN 'Retained'
        WHEN coalesce(codestado, 'ABANDONO') = 'ABANDONO' THEN 'LTFU'
        WHEN codestado = 'TRANSFERIDO PARA' AND datasaidatarv < outcome_date THEN 'Transferred Out'
        WHEN codestado = 'OBITOU' AND datasaidatarv < outcome_date THEN 'Dead'
    END AS outcome
FROM patients
LEFT JOIN (
    SELECT accessfilepath, nid, max(datatarv) AS max_pickup, max(dataproxima) AS max_next_pickup
    FROM pickup_rows GROUP BY ALL
) USING (accessfilepath, nid)
LEFT JOIN (
    SELECT accessfilepath, nid,
        max(dataseguimento) AS max_consult, max(dataproximaconsulta) AS max_next_consult
    FROM consult_rows GROUP BY ALL
) USING (accessfilepath, nid)
LEFT JOIN (
    SELECT accessfilepath, nid, min(datainicio) AS group_start
    FROM membership_rows JOIN group_rows USING (accessfilepath, numgaac) GROUP BY ALL
) USING (accessfilepath, nid)
