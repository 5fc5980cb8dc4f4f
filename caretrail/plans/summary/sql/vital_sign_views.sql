-- uses: vital_sign_rows, patient_background
SELECT
    CASE
        WHEN codobservacao IN ('PESO', 'PESO-CRIANÇA') THEN 'weight'
        WHEN codobservacao IN (
            'ALTURA', 'ESTATURA', 'ALTURA (CM)', 'ALTURA DA CRIANCA', 'ALTURA-CRIANCA'
        ) THEN 'height'
        WHEN codobservacao = 'IMC' THEN 'bmi'
    END AS view_name,
    accessfilepath, nid, dataobservacao, valor,
    sexo, datanasc, enrolment_age, datainiciotarv, first_pickup
FROM vital_sign_rows
LEFT JOIN patient_background USING (accessfilepath, nid)
WHERE view_name IS NOT NULL
