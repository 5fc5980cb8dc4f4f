-- uses: patients
SELECT accessfilepath, nid, provincia, year(datainiciotarv)::INT AS start_year
FROM patients
WHERE has_facility AND datainiciotarv >= DATE '2015-01-01'
