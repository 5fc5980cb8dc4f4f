-- uses: regimen_cohort_pickups
SELECT *,
    IF(regimen_1 <> regimen_2 OR regimen_2 <> regimen_3, 'changed_regime', 'same_regime')
        AS comparison
FROM (
    SELECT accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, last_regimen,
        max(datatarv) FILTER (pickup_no = 1) AS date_1,
        max(codregime) FILTER (pickup_no = 1) AS regimen_1,
        max(datatarv) FILTER (pickup_no = 2) AS date_2,
        max(codregime) FILTER (pickup_no = 2) AS regimen_2,
        max(datatarv) FILTER (pickup_no = 3) AS date_3,
        max(codregime) FILTER (pickup_no = 3) AS regimen_3
    FROM regimen_cohort_pickups
    GROUP BY ALL
    HAVING count(*) >= 2
)
