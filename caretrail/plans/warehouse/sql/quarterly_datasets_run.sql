-- uses: retention_1m, retention_3m, retention_12m, active_status, viral_load_suppression
-- uses: six_month_eligibility, patient_summary
WITH written (dataset_name, nid, accessfilepath, provincia) AS (
    SELECT 'retention_1m', nid, accessfilepath, provincia FROM retention_1m
    UNION ALL SELECT 'retention_3m', nid, accessfilepath, provincia FROM retention_3m
    UNION ALL SELECT 'retention_12m', nid, accessfilepath, provincia FROM retention_12m
    UNION ALL SELECT 'active_status', nid, accessfilepath, provincia FROM active_status
    UNION ALL SELECT 'viral_load_suppression', nid, accessfilepath, provincia
    FROM viral_load_suppression
    UNION ALL SELECT 'six_month_eligibility', nid, accessfilepath, provincia
    FROM six_month_eligibility
    UNION ALL SELECT 'patient_summary', nid, accessfilepath, provincia FROM patient_summary
)
SELECT dataset_name, count(nid) AS n_rows, count(DISTINCT nid) AS n_nids,
    count(DISTINCT accessfilepath) AS n_files,
    count(nid) FILTER (provincia IS NULL) AS n_without_province
FROM unnest([
    'retention_1m', 'retention_3m', 'retention_12m', 'active_status', 'viral_load_suppression',
    'six_month_eligibility', 'patient_summary'
]) names (dataset_name)
LEFT JOIN written USING (dataset_name)
GROUP BY ALL
