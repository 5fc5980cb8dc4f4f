-- uses: retention_at_horizons
SELECT
    accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, datainiciotarv, cohort_year,
    outcome_date, last_pickup, last_consult, status, outcome
FROM retention_at_horizons
WHERE horizon = '33 days'
