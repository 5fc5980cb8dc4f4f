-- uses: pickups
SELECT accessfilepath, nid, min(datatarv) OVER patient AS first_pickup, datatarv AS last_pickup,
    dataproxima AS next_pickup, codregime AS last_regimen
FROM pickups
WINDOW patient AS (PARTITION BY accessfilepath, nid)
QUALIFY row_number() OVER (
    patient ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
) = 1
