-- The patients whom the drop-out model scores, and what became of them.
-- uses: statuses_28_day, active_status
SELECT accessfilepath, nid, s.provincia, IF(later.status = 'Active', 0, 1) AS dropped
FROM statuses_28_day s
JOIN active_status later USING (accessfilepath, nid)
WHERE eval_date = DATE '2019-09-21' AND NOT early AND s.status = 'Active'
