-- uses: lab_rows, patient_background
SELECT
    CASE
        WHEN codexame = 'CARGA VIRAL' THEN 'viral_load'
        WHEN codexame = 'CD4' AND codparametro = 'ABSOLUTO' THEN 'cd4_count'
        WHEN codexame = 'CD4' AND codparametro = 'PERCENTUAL' THEN 'cd4_percent'
        WHEN codexame IN ('HB', 'HEMOGLOBINA', 'HEMOGLOBÍNA')
            AND coalesce(codparametro, 'HEMOGLOBINA') = 'HEMOGLOBINA' THEN 'haemoglobin'
        WHEN codexame = 'ALT' AND codparametro IS NULL THEN 'alt'
        WHEN codexame = 'PCR' THEN 'pcr'
    END AS view_name,
    accessfilepath, nid, codparametro, dataresultado, datapedido, resultado,
    sexo, datanasc, enrolment_age, datainiciotarv, first_pickup
FROM (SELECT *, unnest(range(copies)) FROM lab_rows)
LEFT JOIN patient_background USING (accessfilepath, nid)
WHERE view_name IS NOT NULL
