-- uses: retention_full_history
SELECT designacao, datainiciotarv, datanasc, sexo, max_pickup,
    count(DISTINCT nid) AS n_nids, min(nid) AS first_nid, max(nid) AS last_nid
FROM retention_full_history
GROUP BY ALL
HAVING n_nids > 1
