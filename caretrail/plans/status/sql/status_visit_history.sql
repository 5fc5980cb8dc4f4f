-- uses: patients, pickups, consults
WITH p AS (
    SELECT *, min(datatarv) OVER patient AS first_pickup,
        row_number() OVER (
            patient ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
        ) AS n
    FROM pickups
    WHERE datatarv <= DATE '2019-12-21'
    WINDOW patient AS (PARTITION BY accessfilepath, nid)
), c AS (
    SELECT *, row_number() OVER (
        PARTITION BY accessfilepath, nid
        ORDER BY dataseguimento DESC, dataproximaconsulta DESC NULLS LAST
    ) AS n
    FROM consults
    WHERE dataseguimento <= DATE '2019-12-21'
)
SELECT accessfilepath, nid,
    p1.datatarv AS last_pickup, p1.dataproxima AS next_pickup, p1.dias AS last_supply,
    p2.datatarv AS prior_pickup, p2.dataproxima AS prior_next_pickup, p2.dias AS prior_supply,
    c1.dataseguimento AS last_consult, c1.dataproximaconsulta AS next_consult,
    c2.dataseguimento AS prior_consult, c2.dataproximaconsulta AS prior_next_consult,
    (IF(last_pickup > last_consult, last_pickup, last_consult) - DATE '2019-12-21')::INT
        AS days_complete,
    (IF(next_pickup > next_consult, next_pickup, next_consult) - DATE '2019-12-21')::INT
        AS days_scheduled,
    CASE
        WHEN last_pickup IS NULL THEN NULL
        WHEN year(least(datainiciotarv, p1.first_pickup)) >= 2019 THEN 'LT_1_Year_ART'
        WHEN year(least(datainiciotarv, p1.first_pickup)) IN (2017, 2018) THEN '1_3_Years_ART'
        WHEN year(least(datainiciotarv, p1.first_pickup)) IN (2015, 2016) THEN '3_5_Years_ART'
        WHEN year(least(datainiciotarv, p1.first_pickup)) < 2014 THEN 'GT_5_Years_ART'
    END AS art_category
FROM patients
LEFT JOIN (FROM p WHERE n = 1) p1 USING (accessfilepath, nid)
LEFT JOIN (FROM p WHERE n = 2) p2 USING (accessfilepath, nid)
LEFT JOIN (FROM c WHERE n = 1) c1 USING (accessfilepath, nid)
LEFT JOIN (FROM c WHERE n = 2) c2 USING (accessfilepath, nid)
