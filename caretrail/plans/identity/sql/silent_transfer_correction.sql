-- uses: active_status, person_linkage
SELECT provincia, count(*) AS n_lost,
    count(*) FILTER (fate = 'active') AS active_elsewhere,
    count(*) FILTER (fate = 'dead') AS dead_elsewhere,
    count(*) FILTER (fate = 'lost') AS still_lost,
    count(DISTINCT (person_nid, person_file)) FILTER (fate = 'lost') AS persons_still_lost
FROM (
    SELECT *, CASE
        WHEN bool_or(status = 'Active') OVER person THEN 'active'
        WHEN bool_or(outcome = 'Dead') OVER person THEN 'dead'
        ELSE 'lost'
    END AS fate
    FROM active_status JOIN person_linkage USING (accessfilepath, nid)
    WINDOW person AS (PARTITION BY person_nid, person_file)
)
WHERE status = 'Not Active' AND outcome IN ('LTFU', 'Abandon')
GROUP BY provincia
