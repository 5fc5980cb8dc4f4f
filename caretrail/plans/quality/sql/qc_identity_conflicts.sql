-- uses: patients
FROM (
    SELECT 'age' AS conflict, nid, datanasc, sexo, count(DISTINCT idade) AS n_values
    FROM patients GROUP BY ALL
    UNION ALL
    SELECT 'birth_date', nid, NULL, sexo, count(DISTINCT datanasc) FROM patients GROUP BY ALL
    UNION ALL
    SELECT 'sex', nid, datanasc, NULL, count(DISTINCT sexo) FROM patients GROUP BY ALL
)
WHERE n_values > 1
