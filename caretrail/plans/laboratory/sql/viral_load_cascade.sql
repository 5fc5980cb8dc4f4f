-- uses: active_status, viral_load_suppression
SELECT
    ['facility', 'district', 'province', 'total'][
        1 + bit_count(grouping(a.provincia, a.distrito, a.hdd))
    ] AS area_level,
    a.provincia, a.distrito, a.hdd,
    count(*) AS n_active,
    count(vl_status) AS n_tested,
    count(*) FILTER (vl_status = 'NOT FAILED') AS n_suppressed,
    n_tested / n_active AS coverage,
    n_suppressed / nullif(n_tested, 0) AS suppression_rate
FROM active_status a
LEFT JOIN viral_load_suppression USING (accessfilepath, nid)
WHERE status = 'Active'
GROUP BY ROLLUP (a.provincia, a.distrito, a.hdd)
HAVING count(*) > 0
