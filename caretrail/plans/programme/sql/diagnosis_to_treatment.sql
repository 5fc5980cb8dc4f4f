-- uses: patients
SELECT
    accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, idade, datanasc,
    datadiagnostico, datainiciotarv, (datainiciotarv - datadiagnostico)::INT AS days_to_start
FROM patients
WHERE datadiagnostico >= DATE '2015-10-01' AND provincia IS NOT NULL
