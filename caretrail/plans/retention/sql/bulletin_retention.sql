-- uses: visits_at_horizons, pickups
WITH cohort AS (
    SELECT h.* EXCLUDE (last_pickup, next_pickup), datatarv AS last_pickup, dataproxima AS next_pickup
    FROM visits_at_horizons h
    JOIN pickups v USING (accessfilepath, nid)
    WHERE horizon IN ('6 months', '12 months', '18 months')
        AND year(datainiciotarv) = 2017 AND datatarv <= outcome_date
    WINDOW patient AS (PARTITION BY accessfilepath, nid, horizon)
    QUALIFY min(datatarv) OVER patient <= datainiciotarv + INTERVAL 6 MONTH
        AND row_number() OVER (
            patient
            ORDER BY IF(horizon = '6 months', datatarv, NULL) DESC,
                dataproxima DESC NULLS LAST, datatarv DESC
        ) = 1
)
SELECT
    accessfilepath, nid, split_part(horizon, ' ', 1)::INT AS horizon_months, hdd, provincia,
    distrito, designacao, sexo, datainiciotarv, outcome_date, last_pickup, next_pickup,
    last_consult, next_consult,
    CASE
        WHEN (datasaidatarv IS NULL OR datasaidatarv < last_pickup OR datasaidatarv < last_consult
                OR datasaidatarv > outcome_date)
            AND (last_pickup > outcome_date - INTERVAL 3 MONTH
                OR last_consult > outcome_date - INTERVAL 3 MONTH
                OR next_consult > outcome_date - INTERVAL 3 MONTH
                OR next_pickup > outcome_date - INTERVAL 2 MONTH) THEN 'Retained'
        WHEN codestado = 'TRANSFERIDO PARA' AND datasaidatarv < outcome_date THEN 'Transferred Out'
        WHEN codestado = 'OBITOU' AND datasaidatarv < outcome_date THEN 'Dead'
        ELSE 'LTFU'
    END AS outcome
FROM cohort
