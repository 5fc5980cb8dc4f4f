-- uses: retention_full_history
SELECT accessfilepath, nid, hdd, designacao, outcome,
    count(*) OVER card AS n_records,
    count(DISTINCT content) OVER card AS n_versions,
    accessfilepath > min(accessfilepath) OVER (PARTITION BY content) AS redundant
FROM (SELECT *, struct_update(r, accessfilepath := '') AS content FROM retention_full_history r)
WINDOW card AS (PARTITION BY nid)
QUALIFY n_records > 1
