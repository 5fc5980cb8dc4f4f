-- uses: patient_summary, patient_summary_social, clinical_stage_view, visit_measures
-- uses: last_regimen_by_year, regimen_switch, regimen_prior_pickups, lab_measure_views
-- uses: vital_sign_views
WITH stored (view_name, content, nid, accessfilepath) AS (
    SELECT 'patient_summary', v::VARCHAR, nid, accessfilepath FROM patient_summary v
    UNION ALL
    SELECT 'patient_summary_social', v::VARCHAR, nid, accessfilepath FROM patient_summary_social v
    UNION ALL
    SELECT 'clinical_stage_view', v::VARCHAR, nid, accessfilepath FROM clinical_stage_view v
    UNION ALL
    SELECT 'visit_measures', v::VARCHAR, nid, accessfilepath FROM visit_measures v
    UNION ALL
    SELECT 'last_regimen_by_year', v::VARCHAR, NULL, NULL FROM last_regimen_by_year v
    UNION ALL
    SELECT 'regimen_switch', v::VARCHAR, nid, accessfilepath FROM regimen_switch v
    UNION ALL
    SELECT 'regimen_cohort', v::VARCHAR, nid, accessfilepath FROM regimen_prior_pickups v
    WHERE pickup_no = 1
    UNION ALL
    SELECT view_name, v::VARCHAR, nid, accessfilepath FROM lab_measure_views v
    UNION ALL
    SELECT view_name, v::VARCHAR, nid, accessfilepath FROM vital_sign_views v
), views AS (
    SELECT unnest([
        'patient_summary', 'patient_summary_social', 'clinical_stage_view', 'visit_measures',
        'last_regimen_by_year', 'regimen_switch', 'regimen_cohort', 'viral_load', 'cd4_count',
        'cd4_percent', 'haemoglobin', 'alt', 'pcr', 'weight', 'height', 'bmi'
    ]) AS view_name
)
SELECT view_name, count(content) AS n_rows, count(DISTINCT content) AS n_distinct_rows,
    IF(view_name = 'last_regimen_by_year', NULL, count(DISTINCT nid)) AS n_nids,
    IF(view_name = 'last_regimen_by_year', NULL, count(DISTINCT accessfilepath)) AS n_files
FROM views
LEFT JOIN stored USING (view_name)
GROUP BY view_name
