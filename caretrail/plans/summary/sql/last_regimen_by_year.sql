-- uses: patient_summary
SELECT year(last_pickup)::INT AS pickup_year, last_regimen, count(*) AS n_patients
FROM patient_summary
GROUP BY ALL
