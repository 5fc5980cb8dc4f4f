-- uses: viral_loads
SELECT DISTINCT nid, dataresultado, vl_status,
    (dense_rank() OVER (PARTITION BY nid ORDER BY dataresultado))::INT AS test_no
FROM viral_loads
WHERE resultado IS NOT NULL
