-- The quarter's regimen cohort, with each member's earlier pickups numbered from the last.
-- uses: patients, pickups
WITH cohort AS (
    SELECT patients.*, codregime AS last_regimen,
        IF(2019 - year(datanasc) < 15, 'Peds', 'Adults') AS age_group
    FROM patients
    JOIN (
        SELECT DISTINCT ON (accessfilepath, nid) * FROM pickups WHERE datatarv < DATE '2019-10-01'
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ) USING (accessfilepath, nid)
    WHERE datatarv BETWEEN '2019-06-20' AND '2019-09-21'
)
SELECT cohort.*, datatarv, codregime,
    (row_number() OVER (
        PARTITION BY accessfilepath, nid
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ))::INT AS pickup_no
FROM cohort
LEFT JOIN (FROM pickups WHERE datatarv BETWEEN '2019-01-20' AND '2019-06-19')
    USING (accessfilepath, nid)
