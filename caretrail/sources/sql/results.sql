-- uses: lab_rows
SELECT * FROM lab_rows WHERE nid IS NOT NULL AND dataresultado IS NOT NULL
