-- uses: viral_loads
SELECT *, max(test_no) OVER () AS matrix_width
FROM (
    SELECT nid, (row_number() OVER (PARTITION BY nid ORDER BY dataresultado))::INT AS test_no,
        dataresultado, max(resultado) AS resultado
    FROM viral_loads
    GROUP BY nid, dataresultado
)
