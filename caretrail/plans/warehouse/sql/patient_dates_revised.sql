-- uses: retention_full_history, pickups
SELECT accessfilepath, nid, datainiciotarv, first_pickup,
    least(datainiciotarv, first_pickup) AS revised_start, datasaidatarv,
    greatest(max_pickup, max_consult) AS last_visit,
    IF(last_visit > datasaidatarv, NULL, datasaidatarv) AS revised_exit,
    datasaidatarv IS NOT NULL AND revised_exit IS NULL AS exit_voided
FROM retention_full_history
LEFT JOIN (SELECT accessfilepath, nid, min(datatarv) AS first_pickup FROM pickups GROUP BY ALL)
    USING (accessfilepath, nid)
