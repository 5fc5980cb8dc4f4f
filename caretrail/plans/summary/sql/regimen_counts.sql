-- uses: patient_summary
SELECT
    IF(grouping(provincia) = 0, 'district', 'national') AS area_level,
    provincia, distrito, age_band, age_group, last_regimen, recent_vl_class,
    IF(last_regimen IS NULL, 0, count(DISTINCT (nid, last_pickup, recent_vl, recent_vl_date)))
        AS n_patients,
    count(DISTINCT nid) AS n_nids
FROM (SELECT *, IF(2019 - year(datanasc) < 15, 'Peds', 'Adults') AS age_group FROM patient_summary)
WHERE last_pickup BETWEEN '2019-10-01' AND '2019-12-31'
GROUP BY GROUPING SETS ((provincia, distrito), ()), age_band, age_group, last_regimen, recent_vl_class
