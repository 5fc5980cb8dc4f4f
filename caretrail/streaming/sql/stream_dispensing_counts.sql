-- uses: pickup_rows
SELECT accessfilepath, date_trunc('month', datatarv)::DATE AS month_start,
    CASE
        WHEN dias BETWEEN 21 AND 35 THEN '1M'
        WHEN dias BETWEEN 83 AND 97 THEN '3M'
        WHEN dias BETWEEN 173 AND 187 THEN '6M'
        ELSE 'Other'
    END AS pickup_type,
    count(*) AS n_pickups,
    count(*) FILTER (entered_utc::DATE - datatarv > 30) AS n_late
FROM pickup_rows
WHERE datatarv IS NOT NULL
GROUP BY ALL
