-- uses: patient_summary
SELECT IF(grouping(provincia) = 0, 'province', 'total') AS area_level, provincia,
    count(DISTINCT nid) AS n_nids,
    count(DISTINCT designacao) AS n_facilities,
    count(DISTINCT nid) FILTER (
        last_regimen IS NULL AND last_pickup BETWEEN '2019-10-01' AND '2019-12-31'
    ) AS n_missing_regimen
FROM patient_summary
GROUP BY ROLLUP (provincia)
