-- uses: retention_at_horizons
SELECT
    accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, datanasc, datainiciotarv,
    cohort_year, fiscal_year, outcome_date, last_pickup, next_pickup, last_consult, next_consult,
    status, outcome
FROM retention_at_horizons
WHERE horizon = '12 months'
