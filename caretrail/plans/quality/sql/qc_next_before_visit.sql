-- uses: retention_full_history
SELECT accessfilepath, nid, hdd, max_pickup, max_next_pickup, max_consult, max_next_consult,
    coalesce(max_next_pickup < max_pickup, false) AS pickup_flaw,
    coalesce(max_next_consult < max_consult, false) AS consult_flaw
FROM retention_full_history
WHERE pickup_flaw OR consult_flaw
