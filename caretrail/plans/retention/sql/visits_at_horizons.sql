-- Each patient's last pickup and consultation at every horizon after their start.
-- uses: patients, pickups, consults
WITH deadlines AS (
    SELECT *, (datainiciotarv + horizon::INTERVAL)::DATE AS outcome_date
    FROM (
        SELECT *, unnest([
            '33 days', '120 days', '6 months', '12 months', '18 months', '24 months', '36 months'
        ]) AS horizon
        FROM patients
    )
), with_pickup AS (
    SELECT d.*, datatarv AS last_pickup, dataproxima AS next_pickup
    FROM deadlines d
    LEFT JOIN pickups v
        ON v.nid = d.nid AND v.accessfilepath = d.accessfilepath AND datatarv <= outcome_date
    QUALIFY row_number() OVER (
        PARTITION BY d.nid, d.accessfilepath, horizon
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST
    ) = 1
)
SELECT d.*, dataseguimento AS last_consult, dataproximaconsulta AS next_consult
FROM with_pickup d
LEFT JOIN consults v
    ON v.nid = d.nid AND v.accessfilepath = d.accessfilepath AND dataseguimento <= outcome_date
QUALIFY row_number() OVER (
    PARTITION BY d.nid, d.accessfilepath, horizon
    ORDER BY dataseguimento DESC, dataproximaconsulta DESC NULLS LAST
) = 1
