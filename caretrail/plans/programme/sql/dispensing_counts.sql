-- uses: pickup_rows
SELECT provincia, distrito, year(datatarv)::INT AS pickup_year, month(datatarv)::INT AS pickup_month,
    CASE
        WHEN dias BETWEEN 21 AND 35 THEN '1M'
        WHEN dias BETWEEN 83 AND 97 THEN '3M'
        WHEN dias BETWEEN 173 AND 187 THEN '6M'
        ELSE 'Other'
    END AS pickup_type,
    count(*) AS n_pickups, count(DISTINCT datatarv) AS n_dates, count(DISTINCT nid) AS n_nids
FROM (SELECT DISTINCT accessfilepath, nid, datatarv, dias FROM pickup_rows)
JOIN (SELECT DISTINCT accessfilepath, provincia, distrito FROM t_hdd) USING (accessfilepath)
WHERE datatarv >= DATE '2015-10-01' AND provincia IS NOT NULL
GROUP BY ALL
