-- uses: consult_rows
SELECT * FROM consult_rows WHERE nid IS NOT NULL AND dataseguimento IS NOT NULL
