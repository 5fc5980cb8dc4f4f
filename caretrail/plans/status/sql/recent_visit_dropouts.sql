-- uses: active_status_recent_visit
SELECT
    b.eval_date, b.accessfilepath, b.nid, b.hdd, b.provincia, b.distrito, b.designacao, b.pregnant,
    a.status AS prior_status, b.status, a.outcome AS prior_outcome, b.outcome,
    IF(a.status = 'Active' AND b.status = 'Not Active', 'Dropped Out', b.status) AS movement,
    IF(movement = 'Dropped Out', 'Dropped Out', 'Active') AS two_way_movement
FROM active_status_recent_visit b
LEFT JOIN active_status_recent_visit a
    ON a.accessfilepath = b.accessfilepath AND a.nid = b.nid
    AND b.eval_date = a.eval_date + INTERVAL 1 MONTH
WHERE b.eval_date > DATE '2018-10-21'
