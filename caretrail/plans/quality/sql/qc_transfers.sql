-- uses: patients
SELECT nid, datanasc, sexo,
    count(DISTINCT designacao) AS n_facilities,
    count(*) AS n_records,
    count(*) FILTER (codestado = 'TRANSFERIDO PARA') AS n_coded_transfers
FROM patients
GROUP BY ALL
HAVING n_facilities > 1
