-- uses: quarter_status_dedup
SELECT eval_date, provincia,
    count(*) FILTER (outcome = 'Active') AS n_active,
    count(DISTINCT designacao) AS n_facilities
FROM quarter_status_dedup
GROUP BY ALL
