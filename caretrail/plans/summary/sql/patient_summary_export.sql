-- uses: patient_summary, patient_summary_social, patients, pickups
SELECT
    clinical.*, datadiagnostico, idade AS enrolment_age, meses AS enrolment_months,
    tipotarv AS last_pickup_type,
    year(datadiagnostico)::INT AS diagnosis_year,
    year(clinical.dataabertura)::INT AS enrolment_year,
    year(clinical.datainiciotarv)::INT AS start_year,
    year(first_pickup)::INT AS first_pickup_year,
    social.* EXCLUDE (accessfilepath, nid)
FROM patient_summary clinical
JOIN patient_summary_social social USING (accessfilepath, nid)
JOIN patients USING (accessfilepath, nid)
LEFT JOIN (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM pickups WHERE datatarv < DATE '2020-01-01'
    ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
) USING (accessfilepath, nid)
