-- uses: patients, pickups, consults, active_status_monthly
WITH dates AS (
    SELECT unnest(generate_series(DATE '2018-06-21', DATE '2019-06-21', INTERVAL 1 MONTH))::DATE
        AS eval_date
), p AS (
    SELECT *, row_number() OVER (
        PARTITION BY eval_date, accessfilepath, nid
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ) AS n
    FROM pickups JOIN dates ON datatarv <= eval_date
), c AS (
    SELECT *, row_number() OVER (
        PARTITION BY eval_date, accessfilepath, nid
        ORDER BY dataseguimento DESC, dataproximaconsulta DESC NULLS LAST
    ) AS n
    FROM consults JOIN dates ON dataseguimento <= eval_date
)
SELECT eval_date, accessfilepath, nid, s.hdd, s.provincia, s.distrito, s.designacao, sexo, datanasc,
    idade, datadiagnostico, dataabertura, s.datainiciotarv, datasaidatarv, codestado,
    last_pickup, next_pickup, p1.dias AS last_supply,
    p2.datatarv AS prior_pickup, p2.dataproxima AS prior_next_pickup, p2.dias AS prior_supply,
    last_consult, next_consult,
    c2.dataseguimento AS prior_consult, c2.dataproximaconsulta AS prior_next_consult,
    (IF(last_pickup > last_consult, last_pickup, last_consult) - eval_date)::INT AS days_complete,
    (IF(next_pickup > next_consult, next_pickup, next_consult) - eval_date)::INT AS days_scheduled,
    CASE
        WHEN last_pickup IS NULL THEN NULL
        WHEN date_diff('year', s.datainiciotarv, eval_date) < 1 THEN 'LT_1_Year_ART'
        WHEN date_diff('year', s.datainiciotarv, eval_date) IN (1, 2) THEN '1_3_Years_ART'
        WHEN date_diff('year', s.datainiciotarv, eval_date) IN (3, 4) THEN '3_5_Years_ART'
        WHEN date_diff('year', s.datainiciotarv, eval_date) > 5 THEN 'GT_5_Years_ART'
    END AS art_category,
    status, outcome
FROM active_status_monthly s
JOIN patients USING (accessfilepath, nid)
LEFT JOIN (FROM p WHERE n = 1) p1 USING (eval_date, accessfilepath, nid)
LEFT JOIN (FROM p WHERE n = 2) p2 USING (eval_date, accessfilepath, nid)
LEFT JOIN (FROM c WHERE n = 2) c2 USING (eval_date, accessfilepath, nid)
