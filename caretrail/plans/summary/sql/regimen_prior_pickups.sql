-- uses: regimen_cohort_pickups
SELECT
    accessfilepath, nid, pickup_no, hdd, provincia, distrito, designacao, sexo, age_group,
    last_regimen, datatarv, codregime
FROM regimen_cohort_pickups
WHERE pickup_no <= 2
