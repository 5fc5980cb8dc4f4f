-- uses: pickup_rows
SELECT * FROM pickup_rows WHERE nid IS NOT NULL AND datatarv IS NOT NULL
