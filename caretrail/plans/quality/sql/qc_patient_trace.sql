-- uses: patients, pickup_rows, consult_rows, retention_full_history
WITH steps (nid, accessfilepath, origin, event_date, next_date, detail) AS (
    SELECT nid, accessfilepath, 'patient', datainiciotarv, datasaidatarv, codestado FROM patients
    UNION SELECT nid, accessfilepath, 'pickup', datatarv, dataproxima, NULL FROM pickup_rows
    UNION SELECT nid, accessfilepath, 'consult', dataseguimento, dataproximaconsulta, NULL
    FROM consult_rows
    UNION SELECT nid, accessfilepath, 'cohort', outcome_date, NULL, outcome
    FROM retention_full_history
)
SELECT nid,
    (row_number() OVER (
        PARTITION BY nid
        ORDER BY event_date NULLS FIRST, accessfilepath, origin, next_date NULLS FIRST
    ))::INT AS step_no,
    accessfilepath, origin, event_date, next_date, detail
FROM steps
WHERE nid IN (SELECT nid FROM patients GROUP BY nid HAVING count(*) > 1)
