-- uses: lab_measure_views, vital_sign_views
SELECT accessfilepath, nid, visit_date, alt, bmi, cd4
FROM (
    SELECT accessfilepath, nid, dataresultado AS visit_date, resultado AS alt
    FROM lab_measure_views WHERE view_name = 'alt'
)
FULL JOIN (
    SELECT accessfilepath, nid, dataobservacao AS visit_date, valor AS bmi
    FROM vital_sign_views WHERE view_name = 'bmi'
) USING (accessfilepath, nid, visit_date)
FULL JOIN (
    SELECT accessfilepath, nid, dataresultado AS visit_date, resultado AS cd4
    FROM lab_measure_views WHERE view_name = 'cd4_count'
) USING (accessfilepath, nid, visit_date)
