-- The standard cohorts at every horizon.
-- uses: visits_at_horizons
SELECT *,
    year(datainiciotarv)::INT AS cohort_year,
    (cohort_year + (datainiciotarv >= make_date(cohort_year, 9, 21))::INT) AS fiscal_year,
    CASE
        WHEN outcome_date > DATE '2019-12-21' THEN 'Not Evaluated'
        WHEN (datasaidatarv IS NULL OR datasaidatarv < last_pickup OR datasaidatarv < last_consult
                OR datasaidatarv > outcome_date)
            AND CASE horizon
                WHEN '33 days' THEN last_pickup > datainiciotarv OR last_consult > datainiciotarv
                WHEN '120 days'
                    THEN last_pickup >= outcome_date - 61 OR last_consult >= outcome_date - 61
                ELSE last_pickup > outcome_date - 90 OR last_consult > outcome_date - 90
                    OR (next_pickup > outcome_date - 60 AND next_pickup <= outcome_date)
            END THEN 'Retained'
        ELSE 'Not Retained'
    END AS status,
    CASE
        WHEN status <> 'Not Retained' THEN status
        WHEN codestado = 'TRANSFERIDO PARA' AND datasaidatarv < outcome_date THEN 'Transferred Out'
        WHEN codestado = 'OBITOU' AND datasaidatarv < outcome_date THEN 'Dead'
        ELSE 'LTFU'
    END AS outcome
FROM visits_at_horizons
WHERE datainiciotarv >= DATE '2012-01-01' AND last_pickup >= datainiciotarv
