-- uses: consult_rows, patient_background
SELECT
    accessfilepath, nid, dataseguimento, estadiooms,
    sexo, datanasc, enrolment_age, datainiciotarv, first_pickup
FROM (SELECT *, unnest(range(copies)) FROM consult_rows)
LEFT JOIN patient_background USING (accessfilepath, nid)
