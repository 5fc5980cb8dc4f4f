-- The last pickup of each day, with its days past the previous one's appointment.
-- uses: pickups
SELECT *,
    datatarv - lag(dataproxima) OVER (PARTITION BY accessfilepath, nid ORDER BY datatarv) AS delay
FROM (
    SELECT DISTINCT ON (accessfilepath, nid, datatarv) * FROM pickups
    ORDER BY dataproxima DESC NULLS LAST, idtarv DESC
)
