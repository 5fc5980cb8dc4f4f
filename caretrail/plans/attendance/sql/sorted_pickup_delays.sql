-- uses: pickup_delays
SELECT accessfilepath, year(datatarv) AS pickup_year, list(delay ORDER BY delay) AS delays
FROM pickup_delays
WHERE delay IS NOT NULL
GROUP BY ALL
