-- uses: cd4_rows
SELECT *, max(test_no) OVER () AS matrix_width
FROM (
    SELECT nid, from_first_dated::INT AS test_no, dataresultado,
        max(resultado) AS resultado, max(severity) AS severity
    FROM cd4_rows
    WHERE codparametro = 'ABSOLUTO' AND dataresultado IS NOT NULL
    GROUP BY nid, from_first_dated, dataresultado
)
