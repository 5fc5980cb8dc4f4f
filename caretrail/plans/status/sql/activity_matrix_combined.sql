-- uses: patients, activity_matrices
SELECT hdd, nid, COLUMNS('^(\d+)_(\w+)$') AS '\2_\1'
FROM (SELECT DISTINCT hdd, nid FROM patients)
JOIN (
    PIVOT activity_matrices
    ON period_no IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13)
    USING max(started) AS started, max(exited) AS exited, max(exit_code) AS exit_code,
        max(picked_up) AS picked_up, max(pickup_due) AS pickup_due, max(consulted) AS consulted
    GROUP BY nid
) USING (nid)
