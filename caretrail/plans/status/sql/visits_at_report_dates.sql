-- Each patient's visits on every 21st from June 2018 to December 2019. Rows marked early see
-- only what was keyed in before October 2019.
-- uses: patients, pickups, consults
WITH occasions AS (
    SELECT *, false AS early,
        unnest(generate_series(DATE '2018-06-21', DATE '2019-12-21', INTERVAL 1 MONTH))::DATE
            AS eval_date
    FROM patients
    UNION ALL
    SELECT *, true, DATE '2019-09-21' FROM patients
), with_pickup AS (
    SELECT o.*, datatarv AS last_pickup, dataproxima AS next_pickup,
        least(datainiciotarv, min(datatarv) OVER occasion) AS revised_start
    FROM occasions o
    LEFT JOIN pickups v
        ON v.nid = o.nid AND v.accessfilepath = o.accessfilepath AND datatarv <= eval_date
        AND (NOT early OR entered_utc IS NULL OR entered_utc < TIMESTAMP '2019-10-01')
    WINDOW occasion AS (PARTITION BY o.nid, o.accessfilepath, eval_date, early)
    QUALIFY row_number() OVER (occasion ORDER BY datatarv DESC, dataproxima DESC NULLS LAST) = 1
)
SELECT o.*, dataseguimento AS last_consult, dataproximaconsulta AS next_consult,
    CASE codestado
        WHEN 'ABANDONO' THEN 'Abandon'
        WHEN 'SUSPENDER TRATAMENTO' THEN 'ART Suspend'
        WHEN 'TRANSFERIDO PARA' THEN 'Transferred Out'
        WHEN 'OBITOU' THEN 'Dead'
    END AS coded_exit
FROM with_pickup o
LEFT JOIN consults v
    ON v.nid = o.nid AND v.accessfilepath = o.accessfilepath AND dataseguimento <= eval_date
    AND (NOT early OR entered_utc IS NULL OR entered_utc < TIMESTAMP '2019-10-01')
QUALIFY row_number() OVER (
    PARTITION BY o.nid, o.accessfilepath, eval_date, early
    ORDER BY dataseguimento DESC, dataproximaconsulta DESC NULLS LAST
) = 1
