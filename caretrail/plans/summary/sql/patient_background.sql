-- uses: patients, pickups
SELECT accessfilepath, nid, sexo, datanasc, idade AS enrolment_age, datainiciotarv,
    min(datatarv) FILTER (tipotarv = 'INICIA') AS first_pickup
FROM patients
LEFT JOIN pickups USING (accessfilepath, nid)
GROUP BY ALL
