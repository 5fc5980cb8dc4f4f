-- uses: active_status
SELECT accessfilepath, hdd, provincia, distrito, designacao,
    count(*) AS n_patients, count(*) FILTER (status = 'Active') AS n_active
FROM active_status
GROUP BY ALL
