-- uses: patients, pickup_rows, consult_rows
WITH events AS (
    SELECT nid, 'started' AS kind, datainiciotarv AS day, NULL AS code FROM patients
    UNION ALL SELECT nid, 'exited', datasaidatarv, codestado FROM patients
    UNION ALL SELECT nid, 'picked_up', datatarv, NULL FROM pickup_rows
    UNION ALL SELECT nid, 'pickup_due', dataproxima, NULL FROM pickup_rows
    UNION ALL SELECT nid, 'consulted', dataseguimento, NULL FROM consult_rows
), periods AS (
    SELECT DISTINCT nid, unnest(range(1, 14))::INT AS period_no FROM patients
)
SELECT p.nid, period_no,
    max(IF(kind = 'started', 1, 0)) AS started,
    max(IF(kind = 'exited', 1, 0)) AS exited,
    max(code) AS exit_code,
    max(IF(kind = 'picked_up', 1, 0)) AS picked_up,
    max(IF(kind = 'pickup_due', 1, 0)) AS pickup_due,
    max(IF(kind = 'consulted', 1, 0)) AS consulted
FROM periods p
LEFT JOIN events e
    ON e.nid = p.nid
    AND day >= DATE '2018-04-21' + to_months(period_no)
    AND day < DATE '2018-05-21' + to_months(period_no)
GROUP BY ALL
